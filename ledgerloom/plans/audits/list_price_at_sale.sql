WITH sales AS (
    SELECT record_id, item_pos, product_id, @day{invoice_date} AS invoice_day, item_price
    FROM @invoices WHERE product_id IS NOT NULL AND item_price > 0 AND invoice_day IS NOT NULL
)
SELECT sales.*, product_price AS list_price, fetched_at AS observed_at, item_price / product_price AS price_ratio
FROM sales
LEFT JOIN @products AS listed
    ON product_code = sales.product_id AND product_price > 0 AND CAST(fetched_at AS DATE) <= invoice_day
QUALIFY row_number() OVER (PARTITION BY sales.record_id, item_pos ORDER BY fetched_at DESC, listed.record_id DESC) = 1
