SELECT run_id, entity, page, len(results) AS records,
       CAST(sum(len(results)) OVER (PARTITION BY run_id, entity ORDER BY page) AS BIGINT) AS running_total
FROM @kept_pages
