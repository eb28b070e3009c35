-- Values are compared by their JSON spelling. Adding 0 spells -0.0 like the equal 0.0.
WITH newest AS (
    SELECT * REPLACE (product_price + 0.0 AS product_price)
    FROM @products WHERE product_id <> 'None' @newest{product_id}
), stored AS (
    SELECT * REPLACE (product_price + 0.0 AS product_price, product_cost + 0.0 AS product_cost) FROM stg_products
), compared AS (
    SELECT product_id, loaded_at, record_id, fetched_at, to_json(stored) AS stale, to_json(newest) AS fresh,
           unnest(json_keys(to_json(stored))) AS column_name
    FROM stored JOIN newest USING (product_id)
)
SELECT product_id, column_name, count(*) AS stale_rows, min(loaded_at) AS first_loaded_at, record_id, fetched_at
FROM compared
WHERE column_name <> 'loaded_at' AND (stale ->> column_name) IS DISTINCT FROM (fresh ->> column_name)
GROUP BY ALL
