SELECT * EXCLUDE (started_at)
FROM @synced_lines
ANTI JOIN (SELECT invoice_id, coalesce(item_id, 'None') AS item_id FROM stg_invoices) USING (invoice_id, item_id)
@first_run{invoice_id, item_id}
