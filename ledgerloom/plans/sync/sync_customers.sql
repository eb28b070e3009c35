WITH source AS @kept_records{customers}
SELECT * EXCLUDE (loaded_at), CAST(NULL AS VARCHAR) AS run_id FROM stg_customers
UNION ALL BY NAME
SELECT * EXCLUDE (started_at, page, pos) FROM @customer_rows{source}
WHERE customer_id NOT IN (SELECT customer_id FROM stg_customers)
@first_run{customer_id}
