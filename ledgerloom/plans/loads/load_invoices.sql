SELECT * EXCLUDE (loaded_at) FROM stg_invoices
UNION ALL
SELECT coalesce(source_id, @surrogate{record_id, item_pos}), @line_columns FROM @invoices
