SELECT * EXCLUDE (run_id, page, pos, fetched_at) FROM @customers
