WITH marked AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER (ORDER BY fetched_at) + INTERVAL 120 SECONDS, true) AS opens
    FROM (SELECT DISTINCT * FROM fetch_log WHERE status = 429)
)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
       count(DISTINCT run_id) AS runs, count(DISTINCT (run_id, entity, page)) AS pages
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY fetched_at) AS episode FROM marked)
GROUP BY episode
