WITH sales AS (
    FROM @invoices WHERE source_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, record_id DESC) = 1
), sold AS (
    SELECT product_id AS product_code, sum(item_quantity) AS units FROM sales
    WHERE product_id <> '' AND @day{invoice_date} BETWEEN DATE '2024-01-02' AND DATE '2024-03-31'
    GROUP BY ALL
), newest AS (
    FROM @products WHERE product_id <> 'None' @newest{product_id}
)
SELECT product_id, product_code, product_stock, coalesce(units, 0) AS units_sold,
       CASE WHEN product_stock <= 0 THEN 'out_of_stock'
            WHEN units_sold <= 0 THEN 'no_sales'
            ELSE 'selling' END AS state,
       IF(state = 'selling', 90 * CAST(product_stock AS DOUBLE) / units_sold, NULL) AS days_of_cover
FROM newest LEFT JOIN sold USING (product_code)
WHERE has_stock_control = 1 AND product_stock IS NOT NULL
