SELECT record_id, invoice_number, status AS invoice_status
FROM (SELECT record_id, @header FROM @records{invoice_records})
