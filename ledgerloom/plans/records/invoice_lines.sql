SELECT record_id, item_pos, source_id, coalesce(source_id, @surrogate{record_id, item_pos}) AS invoice_id, @line_columns
FROM @invoices
