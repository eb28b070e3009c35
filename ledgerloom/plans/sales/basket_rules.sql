WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT invoice_id, product_id FROM @lines WHERE product_id IS NOT NULL AND item_quantity > 0)
)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS baskets, baskets / one.support AS confidence,
       baskets * (SELECT count(DISTINCT invoice_id) FROM members) / (one.support * other.support) AS lift
FROM members AS one JOIN members AS other USING (invoice_id)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.support, other.support
HAVING baskets >= 3
