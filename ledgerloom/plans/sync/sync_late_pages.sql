WITH receipts AS (
    SELECT run_id, entity, page, attempt, min(landed_at) AS landed_at FROM fetch_landings GROUP BY ALL
), seen AS (
    SELECT sync, fetch_log.*, min(fetched_at) OVER (PARTITION BY sync, run_id, entity) AS started_at
    FROM fetch_log LEFT JOIN receipts USING (run_id, entity, page, attempt), (VALUES (1), (2)) AS syncs (sync)
    WHERE sync = 2 OR coalesce(landed_at, fetched_at) < '2023-12-01'
), answered AS (
    SELECT *, @parsed{body} AS content, IF(status = 200, @elements{content -> 'results'}, []) AS results
    FROM seen
    WHERE attempt <= 6 AND status <> 429
    QUALIFY row_number() OVER (PARTITION BY sync, run_id, entity, page ORDER BY attempt) = 1
), kept AS (
    FROM answered
    WHERE len(results) > 0
    QUALIFY page = row_number() OVER (PARTITION BY sync, run_id, entity ORDER BY page)
), loaded AS (
    FROM kept QUALIFY sync = min(sync) OVER (PARTITION BY run_id, entity, page)
), docs AS (
    SELECT entity, run_id, page, sync, started_at, unnest(results) AS doc FROM loaded
), customers AS (FROM docs WHERE entity = 'customers'),
products AS (FROM docs WHERE entity = 'products'),
invoices AS (FROM docs WHERE entity = 'invoices'),
unseen AS (
    SELECT entity, run_id, page, sync, started_at, customer_id AS id
    FROM @customer_rows{customers} ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT entity, run_id, page, sync, started_at, product_id
    FROM @product_rows{products} ANTI JOIN stg_products USING (product_id)
), stored AS (
    SELECT entity, run_id, page, false AS is_current
    FROM unseen
    QUALIFY rank() OVER (PARTITION BY entity, id ORDER BY sync, started_at, run_id) = 1
    UNION ALL
    SELECT entity, run_id, page,
           source_id IS NULL OR rank() OVER (PARTITION BY source_id ORDER BY began_at DESC, run_id DESC) = 1
    FROM @invoice_rows{invoices}
    JOIN (SELECT run_id, entity, min(fetched_at) AS began_at FROM fetch_log GROUP BY ALL) USING (run_id, entity)
)
SELECT entity, run_id, page, sync, attempt,
       count(is_current) AS rows_loaded,
       IF(entity = 'invoices', count(*) FILTER (is_current), NULL) AS current_lines,
       (entity, run_id, page, attempt) NOT IN (SELECT (entity, run_id, page, attempt) FROM kept WHERE sync = 2)
           AS withdrawn
FROM loaded LEFT JOIN stored USING (entity, run_id, page)
GROUP BY entity, run_id, page, sync, attempt
