-- Why a parsed product doc is malformed, or null.
(CASE WHEN @kind{doc} <> 'object' THEN 'not_object'
      WHEN json_type(doc, '$.warehouses') <> 'ARRAY' THEN 'bad_warehouses' END)
