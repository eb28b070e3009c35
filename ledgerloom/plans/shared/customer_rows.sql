-- Parsed customer records that are well-formed, flattened.
(SELECT * EXCLUDE (doc),
        coalesce(doc ->> 'id', 'None') AS customer_id,
        doc ->> 'type' AS customer_type,
        doc ->> 'identification' AS customer_identification,
        @joined_name{doc -> 'name'} AS customer_name,
        @truthy{doc -> 'active'} AS customer_active,
        @truthy{doc -> 'vat_responsible'} AS customer_vat_responsible,
        doc ->> '$.id_type.name' AS customer_id_type_name,
        doc ->> '$.fiscal_responsibilities[0].name' AS customer_fiscal_responsibility_name,
        doc ->> '$.address.address' AS customer_address,
        doc ->> '$.city.city_name' AS customer_city_name,
        doc ->> '$.city.state_name' AS customer_state_name,
        doc ->> '$.phones[0].number' AS customer_phone_number,
        doc ->> 'email' AS customer_email
 FROM $1 WHERE @customer_fault IS NULL)
