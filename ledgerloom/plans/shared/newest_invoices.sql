-- The lines of each invoice's newest well-formed record.
(SELECT * FROM @invoices
 WHERE reason IS NULL AND source_id IS NOT NULL
 QUALIFY rank() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, record_id DESC) = 1)
