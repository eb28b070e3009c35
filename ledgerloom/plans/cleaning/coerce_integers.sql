SELECT record_id, @whole_number{doc -> 'available_quantity'} AS stock FROM @records{product_records}
