-- customer_records, flattened.
(WITH source AS @records{customer_records} SELECT * FROM @customer_rows{source})
