WITH newest AS (SELECT source_id AS invoice_id, @line_columns FROM @newest_invoices)
SELECT *, IF(invoice_id IN (SELECT invoice_id FROM stg_invoices), 'replaced', 'inserted') AS action FROM newest
UNION ALL
SELECT * EXCLUDE (loaded_at), 'kept' FROM stg_invoices ANTI JOIN newest USING (invoice_id)
