SELECT * EXCLUDE (item_pos, fetched_at)
FROM @payment_lines
WHERE @day{invoice_date} < CAST(fetched_at AS DATE)
QUALIFY item_pos = max(item_pos) OVER (PARTITION BY response_id, pos)
