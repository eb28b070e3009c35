-- The columns of a record table besides its doc.
record_id, run_id, page, pos, fetched_at
