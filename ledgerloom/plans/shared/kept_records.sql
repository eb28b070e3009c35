-- The records on one entity's kept pages, with the time at which their run began.
(SELECT run_id, started_at, page, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, unnest(results) AS doc
 FROM @kept_pages
 JOIN (SELECT run_id, entity, min(fetched_at) AS started_at FROM fetch_log GROUP BY ALL) USING (run_id, entity)
 WHERE entity = '$1')
