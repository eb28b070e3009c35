WITH created AS (
    SELECT 'customers' AS entity, *, doc ->> '$.metadata.created' AS created FROM @records{customer_records}
    UNION ALL
    SELECT 'products', *, doc ->> '$.metadata.created' FROM @records{product_records}
    UNION ALL
    SELECT 'invoices', *, IF(@truthy{doc -> 'created_at'}, doc ->> 'created_at', doc ->> 'date')
    FROM @records{invoice_records}
)
SELECT entity, record_id, doc ->> 'id' AS raw_id, @day{created} AS created_day
FROM created
WHERE created_day >= DATE '2021-02-17'
