SELECT record_id, doc ->> 'id' AS raw_id, @day{doc ->> '$.metadata.created'} AS created_day
FROM @records{product_records}
WHERE created_day >= DATE '2021-02-17'
