WITH totals AS (
    SELECT @month{day} AS month, product_id, @money{item_total} AS revenue, coalesce(sum(item_quantity), 0) AS quantity
    FROM @lines WHERE day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, revenue, quantity
FROM totals
QUALIFY position <= 10
