SELECT run_id, entity, stop_page, stop_reason, stop_status,
       60 * count(*) FILTER (status = 429 AND page <= stop_page AND attempt <= coalesce(answered, 6)) AS wait_seconds,
       count(DISTINCT page) FILTER (page > stop_page) AS stranded_pages
FROM (SELECT DISTINCT * FROM fetch_log)
JOIN @outcomes USING (run_id, entity)
LEFT JOIN (SELECT run_id, entity, page, attempt AS answered FROM @answers) USING (run_id, entity, page)
GROUP BY ALL
