WITH observed AS (
    SELECT * EXCLUDE (record_id, run_id, page, pos), struct_pack(*COLUMNS('^customer_')) AS state
    FROM @customers WHERE customer_id <> 'None' @newest{customer_id, fetched_at}
), changes AS (
    FROM observed QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY fetched_at)
)
SELECT * EXCLUDE (fetched_at, state), CAST(row_number() OVER timeline AS INTEGER) AS version,
       fetched_at AS valid_from, lead(fetched_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY fetched_at)
