SELECT invoice_id, invoice_number, min(invoice_id) OVER invoice AS merged_id, count(*) OVER invoice AS fragments,
       loaded_at = max(loaded_at) OVER invoice AS is_current
FROM (FROM stg_invoices QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1)
WHERE invoice_number IS NOT NULL
WINDOW invoice AS (PARTITION BY invoice_number, invoice_date, created_date, customer_id)
QUALIFY fragments > 1
