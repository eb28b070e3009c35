-- product_records, flattened.
(WITH source AS @records{product_records} SELECT * FROM @product_rows{source})
