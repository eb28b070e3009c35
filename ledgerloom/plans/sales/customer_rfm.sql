WITH habits AS (
    SELECT customer_id, CAST(DATE '2023-07-01' - max(day) AS INTEGER) AS recency_days,
           count(DISTINCT invoice_id) AS frequency, @money{item_total} AS monetary
    FROM @lines WHERE customer_id IS NOT NULL AND day < DATE '2023-07-01' GROUP BY ALL
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM habits
