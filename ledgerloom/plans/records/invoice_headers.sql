SELECT record_id, @header FROM @records{invoice_records} WHERE json_type(doc) = 'OBJECT'
