-- The lines of parsed invoice records, each with its raw item and its record's fault, before surrogate ids.
(WITH headed AS (
    SELECT *, @header FROM @checked_invoices{$1} WHERE @kind{doc} = 'object'
), expanded AS (
    SELECT * FROM @items{headed} WHERE bad_pos IS NULL OR item_pos < bad_pos
    UNION ALL
    SELECT *, NULL, -1 FROM headed WHERE len(@elements{doc -> 'items'}) = 0
)
SELECT * EXCLUDE (doc, bad_pos),
       coalesce(@non_blank{item ->> 'id'}, '0') AS item_id,
       item ->> 'code' AS product_id,
       item ->> 'description' AS item_description,
       @number_or_zero{item -> 'quantity'} AS item_quantity,
       @plain_number{item -> '$.price.value'} AS item_price,
       @number_or_zero{item -> 'total'} AS item_total,
       @plain_number{item -> '$.taxes[0].value'} AS item_tax,
       @number_or_zero{item -> 'discount'} AS item_discount
FROM expanded)
