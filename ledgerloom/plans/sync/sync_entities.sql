WITH customers AS @kept_records{customers},
products AS @kept_records{products},
invoices AS @kept_records{invoices},
customer_rows AS @customer_rows{customers},
product_rows AS @product_rows{products},
invoice_rows AS @invoice_rows{invoices},
loads (entity, rejected, rows_extracted, rows_inserted, stored) AS (
    SELECT 'customers',
           (SELECT count(@customer_fault) FROM customers),
           (SELECT count(*) FROM customer_rows),
           (SELECT count(*)
            FROM (FROM customer_rows ANTI JOIN stg_customers USING (customer_id) @first_run{customer_id})),
           (SELECT count(*) FROM stg_customers)
    UNION ALL
    SELECT 'products',
           (SELECT count(@product_fault) FROM products),
           (SELECT count(*) FROM product_rows),
           (SELECT count(*)
            FROM (FROM product_rows ANTI JOIN stg_products USING (product_id) @first_run{product_id})),
           (SELECT count(*) FROM stg_products)
    UNION ALL
    SELECT 'invoices',
           (SELECT count(reason) FROM @checked_invoices{invoices}),
           (SELECT count(*) FROM invoice_rows),
           (SELECT count(*) FROM invoice_rows),
           (SELECT count(*) FROM stg_invoices)
)
SELECT entity,
       count(run_id) AS runs,
       count(*) FILTER (stop_reason <> 'end') AS truncated_runs,
       CAST(coalesce(sum(pages_kept), 0) AS BIGINT) AS pages,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
       rejected, rows_extracted, rows_inserted, stored + rows_inserted AS target_rows, 'ok' AS outcome
FROM loads LEFT JOIN @outcomes USING (entity)
GROUP BY ALL
