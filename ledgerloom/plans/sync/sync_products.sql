WITH source AS @kept_records{products}
SELECT * EXCLUDE (loaded_at), CAST(NULL AS VARCHAR) AS run_id FROM stg_products
UNION ALL BY NAME
SELECT * EXCLUDE (started_at, page, pos) FROM @product_rows{source}
WHERE product_id NOT IN (SELECT product_id FROM stg_products)
@first_run{product_id}
