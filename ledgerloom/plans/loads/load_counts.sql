WITH landed AS (
    SELECT 'customers' AS entity, run_id, count(*) AS records FROM customer_records GROUP BY ALL
    UNION ALL SELECT 'products', run_id, count(*) FROM product_records GROUP BY ALL
    UNION ALL SELECT 'invoices', run_id, count(*) FROM invoice_records GROUP BY ALL
), extracted AS (
    SELECT 'customers' AS entity, run_id, record_id, customer_id AS id,
           customer_id NOT IN (SELECT customer_id FROM stg_customers) AS unseen
    FROM @customers
    UNION ALL
    SELECT 'products', run_id, record_id, product_id, product_id NOT IN (SELECT product_id FROM stg_products)
    FROM @products
    UNION ALL
    SELECT 'invoices', run_id, record_id, source_id, source_id NOT IN (SELECT invoice_id FROM stg_invoices)
    FROM @invoices
)
SELECT entity, run_id, records, count(record_id) AS rows_extracted,
       count(record_id) FILTER (unseen OR entity = 'invoices') AS rows_to_insert,
       count(DISTINCT id) FILTER (unseen) AS new_keys
FROM landed LEFT JOIN extracted USING (entity, run_id)
GROUP BY ALL
