WITH dated AS (
    SELECT *, @month{day} AS month FROM (SELECT DISTINCT *, @day{invoice_date} AS day FROM stg_invoices)
), versions AS (
    SELECT invoice_id, month, max(loaded_at) AS current_load,
           max(loaded_at) FILTER (loaded_at < month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS closed_load
    FROM (SELECT DISTINCT invoice_id, month FROM dated)
    JOIN (SELECT DISTINCT invoice_id, loaded_at FROM dated) USING (invoice_id)
    GROUP BY ALL
), compared AS (
    SELECT month, invoice_id,
           count(*) FILTER (loaded_at = closed_load) AS closed_lines,
           count(*) FILTER (loaded_at = current_load) AS current_lines,
           @money{IF(loaded_at = closed_load, item_total, 0)} AS closed_revenue,
           @money{IF(loaded_at = current_load, item_total, 0)} AS current_revenue
    FROM dated JOIN versions USING (invoice_id, month)
    GROUP BY month, invoice_id
)
SELECT *, CASE WHEN closed_lines = 0 THEN 'added' WHEN current_lines = 0 THEN 'moved' ELSE 'edited' END AS change
FROM compared
WHERE closed_lines <> current_lines OR closed_revenue <> current_revenue
