SELECT invoice_id, item_id, invoice_date, created_date,
       @day{invoice_date} AS invoice_day, @day{created_date} AS created_day
FROM stg_invoices
