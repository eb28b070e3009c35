SELECT run_id, entity, status,
       len(@elements{content -> 'results'}) AS records,
       @declared_total{content} AS declared_total,
       IF(declared_total IS NULL, NULL, greatest(declared_total - records, 0)) AS unread
FROM (SELECT DISTINCT *, IF(status = 200, @parsed{body}, NULL) AS content FROM fetch_log WHERE page = 1 AND attempt = 1)
