WITH runs AS (
    SELECT run_id, count(product_id) AS rows_offered, count(*) FILTER (length(product_name) > 255) AS rows_refused
    FROM (SELECT DISTINCT run_id FROM product_records) LEFT JOIN @products USING (run_id)
    GROUP BY ALL
)
SELECT *, IF(rows_refused = 0, rows_offered, 0) AS rows_stored,
       CASE WHEN rows_offered = 0 THEN 'empty' WHEN rows_refused > 0 THEN 'rolled_back' ELSE 'committed' END AS outcome
FROM runs
