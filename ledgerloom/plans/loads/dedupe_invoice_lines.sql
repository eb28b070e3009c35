SELECT *, count(*) AS copies
FROM (FROM stg_invoices QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY invoice_id))
GROUP BY ALL
