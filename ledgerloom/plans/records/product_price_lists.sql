WITH newest AS (
    SELECT doc ->> 'id' AS product_id, @elements{doc -> 'prices'} AS prices
    FROM @records{product_records} WHERE product_id IS NOT NULL @newest{product_id}
), offers AS (
    SELECT product_id, CAST(generate_subscripts(prices, 1) - 1 AS INTEGER) AS price_pos, unnest(prices) AS offer
    FROM newest
), entries AS (
    SELECT *, CAST(generate_subscripts(listed, 1) - 1 AS INTEGER) AS list_pos, unnest(listed) AS entry
    FROM (SELECT *, @elements{offer -> 'price_list'} AS listed FROM offers)
)
SELECT product_id, price_pos, list_pos, offer ->> 'currency_code' AS currency_code, entry ->> 'name' AS list_name,
       @amount{entry -> 'value'} AS price
FROM entries
WHERE json_type(entry) = 'OBJECT'
