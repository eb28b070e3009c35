WITH purchases AS (
    SELECT customer_id, day, @month{min(day) OVER (PARTITION BY customer_id)} AS cohort
    FROM @lines WHERE customer_id IS NOT NULL AND day IS NOT NULL AND item_quantity > 0
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort, CAST(date_diff('month', cohort, day) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
