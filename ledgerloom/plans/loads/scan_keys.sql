SELECT 'customers' AS entity, customer_id AS entity_id FROM stg_customers
UNION SELECT 'products', product_id FROM stg_products
UNION SELECT 'invoices', invoice_id FROM stg_invoices
