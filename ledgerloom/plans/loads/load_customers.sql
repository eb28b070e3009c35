SELECT * EXCLUDE (loaded_at) FROM stg_customers
UNION ALL
SELECT * EXCLUDE (@landing_columns) FROM @customers ANTI JOIN stg_customers USING (customer_id)
