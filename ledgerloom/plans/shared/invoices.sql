-- invoice_records, expanded into lines.
(WITH source AS @records{invoice_records} SELECT * FROM @invoice_rows{source})
