-- Keeps the rows that each key has in the first run that holds it.
QUALIFY rank() OVER (PARTITION BY $1 ORDER BY started_at, run_id) = 1
