WITH invoices AS @records{invoice_records}, checked AS (
    SELECT 'customers' AS entity, *, @customer_fault AS reason, NULL AS bad_pos FROM @records{customer_records}
    UNION ALL
    SELECT 'products', *, @product_fault, NULL FROM @records{product_records}
    UNION ALL
    SELECT 'invoices', * FROM @checked_invoices{invoices}
)
SELECT entity, record_id, run_id, page, pos, reason, CAST(bad_pos AS INTEGER) AS item_pos
FROM checked
WHERE reason IS NOT NULL
