SELECT record_id, @joined_name{doc -> 'name'} AS name FROM @records{customer_records}
