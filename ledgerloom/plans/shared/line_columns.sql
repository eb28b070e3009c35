-- The invoice staging columns after invoice_id.
item_id, invoice_number, invoice_date, status, created_date, customer_id, customer_name, customer_email,
customer_phone, seller_name, warehouse_name, product_id, item_description, item_quantity, item_price, item_total,
item_tax, item_discount, reference_number, document_type, notes
