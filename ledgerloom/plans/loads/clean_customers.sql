SELECT record_id, customer_id, customer_active, customer_vat_responsible FROM @customers
