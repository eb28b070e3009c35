SELECT run_id, entity, page, attempt, fetched_at, len(results) AS records FROM @kept_pages
