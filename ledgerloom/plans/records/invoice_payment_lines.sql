SELECT * EXCLUDE (fetched_at) FROM @payment_lines
