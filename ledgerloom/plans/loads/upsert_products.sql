WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM stg_products),
newest AS (SELECT * EXCLUDE (@landing_columns) FROM @products WHERE product_id <> 'None' @newest{product_id}),
equal AS (FROM newest INTERSECT (FROM stored QUALIFY count(*) OVER (PARTITION BY product_id) = 1))
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM equal) THEN 'unchanged'
               WHEN product_id IN (SELECT product_id FROM stored) THEN 'updated'
               ELSE 'inserted' END AS action
FROM newest
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newest USING (product_id)
