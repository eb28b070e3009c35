-- The header columns of a parsed invoice doc.
@non_blank{doc ->> 'id'} AS source_id,
IF(@truthy{doc -> 'document_number'}, doc ->> 'document_number', doc ->> 'number') AS invoice_number,
doc ->> 'date' AS invoice_date,
IF(@truthy{doc -> 'state'}, doc ->> 'state', doc ->> 'status') AS status,
IF(@truthy{doc -> 'created_at'}, doc ->> 'created_at', doc ->> 'date') AS created_date,
doc ->> '$.customer.id' AS customer_id,
doc ->> '$.customer.name' AS customer_name,
doc ->> '$.customer.email' AS customer_email,
doc ->> '$.customer.phone' AS customer_phone,
doc ->> '$.seller.name' AS seller_name,
doc ->> '$.warehouse.name' AS warehouse_name,
doc ->> 'reference_number' AS reference_number,
doc ->> 'document_type' AS document_type,
doc ->> 'observations' AS notes
