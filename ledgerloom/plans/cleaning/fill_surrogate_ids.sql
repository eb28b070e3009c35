SELECT record_id, coalesce(@non_blank{doc ->> 'id'}, @surrogate{record_id}) AS invoice_id FROM @records{invoice_records}
