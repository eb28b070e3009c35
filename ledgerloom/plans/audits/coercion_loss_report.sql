WITH items AS (FROM @invoices WHERE item_pos >= 0),
amounts (column_name, raw, flat) AS (
    SELECT 'item_quantity', item -> 'quantity', item_quantity FROM items
    UNION ALL SELECT 'item_total', item -> 'total', item_total FROM items
    UNION ALL SELECT 'item_discount', item -> 'discount', item_discount FROM items
    UNION ALL SELECT 'item_tax', item -> '$.taxes[0].value', item_tax FROM items
    UNION ALL
    SELECT 'item_price', IF(json_type(item, '$.price') = 'OBJECT', item -> '$.price.value', item -> 'price'), item_price
    FROM items
)
SELECT column_name, @kind{raw} AS kind, count(*) AS occurrences,
       count(*) FILTER (@truthy{raw} AND coalesce(flat, 0) = 0) AS lost
FROM amounts
GROUP BY ALL
