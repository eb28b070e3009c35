-- Each item of the well-formed invoices in the usable payment responses.
(WITH pages AS (
    SELECT response_id, fetched_at, @elements{content -> 'results'} AS results
    FROM (SELECT *, @parsed{body} AS content FROM payment_responses)
    WHERE status = 200 AND json_exists(content, '$.pagination')
), sound AS (
    SELECT *
    FROM (SELECT response_id, fetched_at, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos,
                 unnest(results) AS doc
          FROM pages)
    WHERE @kind{doc} = 'object'
      AND @kind{doc -> 'customer'} IN ('object', 'missing')
      AND (NOT @truthy{doc -> 'items'} OR json_type(doc, '$.items') = 'ARRAY')
      AND (NOT @truthy{doc -> 'payments'}
           OR json_exists(doc, '$.payments[0].name') AND json_exists(doc, '$.payments[0].value'))
      AND len(list_filter(@elements{doc -> 'items'}, lambda element: @kind{element} <> 'object')) = 0
)
SELECT response_id, pos, item_pos, fetched_at,
       doc ->> 'id' AS invoice_id,
       doc ->> 'number' AS invoice_number,
       doc ->> 'date' AS invoice_date,
       @number{doc -> 'total'} AS invoice_total,
       doc ->> 'seller' AS seller_id,
       doc ->> '$.customer.id' AS customer_id,
       doc ->> '$.customer.identification' AS customer_identification,
       doc ->> '$.payments[0].name' AS payment_method,
       @number{doc -> '$.payments[0].value'} AS payment_value,
       item ->> 'id' AS item_id,
       item ->> 'code' AS item_code,
       @number{item -> 'quantity'} AS item_quantity,
       @number{item -> 'price'} AS item_price,
       item ->> 'description' AS item_description,
       @number{item -> 'total'} AS item_total
FROM (SELECT * FROM @items{sound}
      UNION ALL
      SELECT *, NULL, -1 FROM sound WHERE len(@elements{doc -> 'items'}) = 0))
