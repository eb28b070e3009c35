WITH priced AS (
    SELECT invoice_id, item_id, product_id, CAST(@cents{item_price} * 100 AS BIGINT) AS price
    FROM @lines WHERE product_id IS NOT NULL AND price > 0
), medians AS (
    SELECT product_id, median(price) AS usual FROM priced GROUP BY ALL HAVING count(*) >= 5
)
SELECT invoice_id, item_id, product_id, price / 100 AS item_price, usual / 100 AS median_price,
       (price / 100) / (usual / 100) AS price_ratio
FROM priced JOIN medians USING (product_id)
WHERE price > 3 * usual OR 3 * price < usual
