-- The distinct rows of each invoice's last load, with the parsed day.
(SELECT DISTINCT *, @day{invoice_date} AS day
 FROM stg_invoices
 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY invoice_id))
