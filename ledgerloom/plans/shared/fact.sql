-- The current lines with one customer and one product each.
(WITH buyers AS (
    SELECT customer_id, customer_state_name, customer_city_name, true AS found FROM stg_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY loaded_at DESC, customer_state_name NULLS LAST, customer_city_name NULLS LAST) = 1
), goods AS (
    SELECT product_code AS product_id, category_name, brand, true AS found FROM stg_products WHERE product_code <> ''
    QUALIFY row_number() OVER (PARTITION BY product_code
        ORDER BY loaded_at DESC, category_name NULLS LAST, brand NULLS LAST) = 1
)
SELECT invoice_id, item_id, day AS invoice_day, document_type,
       customer_id, buyers.found IS NOT NULL AS customer_found, customer_state_name, customer_city_name,
       product_id AS product_code, goods.found IS NOT NULL AS product_found, category_name, brand,
       seller_name, warehouse_name, item_quantity, item_total, item_tax, item_discount
FROM @lines LEFT JOIN buyers USING (customer_id) LEFT JOIN goods USING (product_id))
