WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM stg_customers),
newest AS (SELECT * EXCLUDE (@landing_columns) FROM @customers WHERE customer_id <> 'None' @newest{customer_id}),
equal AS (FROM newest INTERSECT (FROM stored QUALIFY count(*) OVER (PARTITION BY customer_id) = 1))
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM equal) THEN 'unchanged'
               WHEN customer_id IN (SELECT customer_id FROM stored) THEN 'updated'
               ELSE 'inserted' END AS action
FROM newest
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newest USING (customer_id)
