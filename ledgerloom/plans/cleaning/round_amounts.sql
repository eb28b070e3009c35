SELECT record_id,
       @two_decimals{@number{doc -> '$.prices[0].price_list[0].value'}} AS price,
       @two_decimals{@number{doc -> 'available_quantity'}} AS quantity
FROM @records{product_records}
