SELECT record_id,
       doc ->> '$.phones[0].number' AS phone_number,
       doc ->> '$.fiscal_responsibilities[0].name' AS fiscal_responsibility
FROM @records{customer_records}
