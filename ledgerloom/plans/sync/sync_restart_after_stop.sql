WITH customers AS @kept_records{customers},
products AS @kept_records{products},
loaded AS (
    SELECT 'customers' AS entity, run_id, 1 AS one
    FROM @customer_rows{customers} ANTI JOIN stg_customers USING (customer_id) @first_run{customer_id}
    UNION ALL
    SELECT 'products', run_id, 1
    FROM @product_rows{products} ANTI JOIN stg_products USING (product_id) @first_run{product_id}
    UNION ALL
    SELECT 'invoices', run_id, 1 FROM @synced_lines
)
SELECT entity, run_id, pages_kept AS pages_loaded, count(one) AS rows_loaded
FROM @outcomes LEFT JOIN loaded USING (entity, run_id)
GROUP BY ALL
