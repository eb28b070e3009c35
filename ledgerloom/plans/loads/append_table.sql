SELECT invoice_id, @line_columns FROM (SELECT * FROM stg_invoices UNION ALL BY NAME SELECT * FROM @payment_lines)
