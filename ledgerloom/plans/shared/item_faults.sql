-- For each item of a parsed invoice doc, what is wrong with it, or null.
list_transform(@elements{doc -> 'items'}, lambda element:
    CASE WHEN @kind{element} <> 'object' THEN 'bad_item'
         WHEN json_type(element, '$.price.value') IN ('ARRAY', 'OBJECT')
              AND @truthy{json_extract(element, '$.price.value')} THEN 'bad_price'
         WHEN json_type(element, '$.taxes[0].value') IN ('ARRAY', 'OBJECT')
              AND @truthy{json_extract(element, '$.taxes[0].value')} THEN 'bad_tax' END)
