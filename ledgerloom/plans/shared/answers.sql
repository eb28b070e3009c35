-- Each page's first attempt, of the six allowed, that was not throttled.
(SELECT *, @parsed{body} AS content, IF(status = 200, @elements{content -> 'results'}, []) AS results
 FROM fetch_log
 WHERE attempt <= 6 AND status <> 429
 QUALIFY row_number() OVER (PARTITION BY run_id, entity, page ORDER BY attempt) = 1)
