SELECT record_id,
       doc ->> 'id' AS raw_id,
       doc ->> 'description' AS description,
       doc ->> 'additional_fields' AS extra_fields,
       doc ->> '$.prices[1].currency_code' AS second_currency,
       @number{doc -> '$.prices[0].price_list[1].value'} AS second_price,
       @number{doc -> '$.warehouses[0].quantity'} AS first_warehouse_quantity,
       @number{doc -> 'available_quantity'} AS available
FROM @records{product_records}
