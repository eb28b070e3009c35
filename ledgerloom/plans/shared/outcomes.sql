-- Each extract with what it kept, and where and why it stopped.
(WITH kept AS (
    SELECT run_id, entity, count(*) AS pages, sum(len(results)) AS records FROM @kept_pages GROUP BY ALL
), extracts AS (
    SELECT run_id, entity, coalesce(pages, 0) AS pages_kept, CAST(coalesce(records, 0) AS BIGINT) AS records,
           CAST(coalesce(pages, 0) + 1 AS INTEGER) AS stop_page
    FROM (SELECT DISTINCT run_id, entity FROM fetch_log) LEFT JOIN kept USING (run_id, entity)
), tried AS (
    SELECT run_id, entity, page AS stop_page, count(DISTINCT attempt) AS attempts
    FROM fetch_log WHERE attempt <= 6 GROUP BY ALL
)
SELECT extracts.*, answer.status AS stop_status,
       CASE WHEN answer.status IS NULL THEN IF(attempts = 6, 'retries_exhausted', 'gap')
            WHEN answer.status <> 200 THEN 'http_error'
            WHEN json_type(content) = 'OBJECT' AND NOT @truthy{content -> 'results'} THEN 'end'
            ELSE 'bad_body' END AS stop_reason
FROM extracts
LEFT JOIN tried USING (run_id, entity, stop_page)
LEFT JOIN (SELECT *, page AS stop_page FROM @answers) AS answer USING (run_id, entity, stop_page))
