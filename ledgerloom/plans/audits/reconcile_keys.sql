WITH sides (entity, entity_id, delivered) AS (
    SELECT 'customers', coalesce(doc ->> 'id', 'None'), true
    FROM @records{customer_records} WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT 'products', coalesce(doc ->> 'id', 'None'), true
    FROM @records{product_records} WHERE json_type(doc) = 'OBJECT'
    UNION ALL SELECT 'customers', customer_id, false FROM stg_customers
    UNION ALL SELECT 'products', product_id, false FROM stg_products
)
SELECT entity, entity_id, count(*) FILTER (delivered) AS source_rows, count(*) FILTER (NOT delivered) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'source_only'
            WHEN stored_rows > 1 THEN 'stored_repeatedly'
            WHEN source_rows = 0 THEN 'stored_only'
            ELSE 'matched' END AS state
FROM sides
GROUP BY entity, entity_id
