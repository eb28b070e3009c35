SELECT record_id,
       IF(json_exists(doc, '$.code'), doc ->> 'code', '') AS code,
       @number_or_zero{doc -> 'available_quantity'} AS quantity
FROM @records{product_records}
