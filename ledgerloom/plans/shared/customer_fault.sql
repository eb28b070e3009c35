-- Why a parsed customer doc is malformed, or null.
(CASE WHEN @kind{doc} <> 'object' THEN 'not_object'
      WHEN @truthy{doc -> '$.phones[0]'} AND @kind{doc -> '$.phones[0]'} <> 'object' THEN 'bad_phones'
      WHEN @truthy{doc -> '$.fiscal_responsibilities[0]'} AND @kind{doc -> '$.fiscal_responsibilities[0]'} <> 'object'
          THEN 'bad_fiscal_responsibilities'
      WHEN json_type(doc, '$.id_type') <> 'OBJECT' THEN 'bad_id_type'
      WHEN json_type(doc, '$.address') <> 'OBJECT' THEN 'bad_address'
      WHEN json_type(doc, '$.city') <> 'OBJECT' THEN 'bad_city' END)
