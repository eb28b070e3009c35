WITH touched AS (
    SELECT coalesce(left(CAST(@day{invoice_date} AS VARCHAR), 7), 'unknown')
    FROM stg_invoices
    WHERE invoice_id IN (SELECT invoice_id FROM stg_invoices WHERE loaded_at >= TIMESTAMP '2023-06-01')
), months AS (
    SELECT coalesce(left(CAST(day AS VARCHAR), 7), 'unknown') AS month, count(*) AS lines,
           count(DISTINCT invoice_id) AS invoices, @money{item_total} AS revenue
    FROM @lines GROUP BY ALL
)
SELECT *, month IN (FROM touched) AS rewritten FROM months
