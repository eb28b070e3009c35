WITH source AS @records{invoice_records}, items AS (
    SELECT *, [@cents{@amount{coalesce(json_extract(tax, '$.value'), tax)}}
               FOR tax IN @elements{item -> 'taxes'}] AS taxes
    FROM @items{source} WHERE json_type(item) = 'OBJECT'
)
SELECT record_id, item_pos, item ->> 'code' AS product_id,
       @amount{coalesce(item -> '$.price.value', item -> 'price')} AS unit_price,
       @amount{coalesce(item -> '$.discount.value', item -> 'discount')} AS discount,
       len(taxes) AS tax_count,
       @double{coalesce(list_sum(taxes), 0)} AS tax_total
FROM items
