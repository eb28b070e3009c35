SELECT record_id, len(@elements{doc -> 'items'}) AS items, len(@elements{doc -> 'payments'}) AS payments
FROM @records{invoice_records}
