-- The invoice lines on the kept pages, with their lineage.
(SELECT started_at, run_id, page, pos, item_pos, source_id,
        coalesce(source_id, @surrogate{run_id, page, pos, item_pos}) AS invoice_id, @line_columns
 FROM (WITH source AS @kept_records{invoices} SELECT * FROM @invoice_rows{source}))
