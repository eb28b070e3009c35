WITH received AS (
    SELECT run_id, entity, page, @declared_total{content} AS total, unnest(results) ->> 'id' AS id FROM @kept_pages
), counted AS (
    SELECT run_id, entity, count(*) AS records, count(*) - count(id) AS without_id, count(DISTINCT id) AS distinct_ids,
           count(id) - count(DISTINCT id) AS repeats, arg_min(total, page) AS declared_total
    FROM received GROUP BY ALL
)
SELECT *, declared_total - distinct_ids - without_id AS shortfall FROM counted
