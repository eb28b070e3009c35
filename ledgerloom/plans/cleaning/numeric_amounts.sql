WITH source AS @records{invoice_records}
SELECT record_id, item_pos,
       @plain_number{item -> '$.price.value'} AS price, @plain_number{item -> '$.taxes[0].value'} AS tax
FROM @items{source}
WHERE json_type(item) = 'OBJECT'
