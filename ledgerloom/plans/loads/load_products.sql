SELECT * EXCLUDE (loaded_at) FROM stg_products
UNION ALL
SELECT * EXCLUDE (@landing_columns) FROM @products ANTI JOIN stg_products USING (product_id)
