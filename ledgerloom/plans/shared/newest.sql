-- Keeps the newest record of each key.
QUALIFY row_number() OVER (PARTITION BY $1 ORDER BY fetched_at DESC, record_id DESC) = 1
