SELECT * EXCLUDE (item_pos, fetched_at)
FROM @payment_lines
QUALIFY item_pos = max(item_pos) OVER (PARTITION BY response_id, pos)
