SELECT record_id, coalesce(doc ->> 'id', 'None') AS customer_id FROM @records{customer_records}
