SELECT record_id, @truthy{doc -> 'active'} AS active, @truthy{doc -> 'vat_responsible'} AS vat_responsible
FROM @records{customer_records}
