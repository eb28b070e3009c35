WITH revenues AS (
    SELECT product_id, @exact_sum{item_total} AS amount FROM @lines WHERE product_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS position,
           sum(amount) OVER best_first AS held, sum(amount) OVER () AS total
    FROM revenues WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, @double{amount} AS revenue, position, @double{held} / @double{total} AS cumulative_share,
       CASE WHEN (held - amount) * 100 < total * 80 THEN 'A'
            WHEN (held - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
