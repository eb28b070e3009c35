WITH monthly AS (
    SELECT seller_name, @month{day} AS month, count(DISTINCT invoice_id) AS invoices, @exact_sum{item_total} AS amount
    FROM @lines WHERE day IS NOT NULL GROUP BY ALL
)
SELECT own.seller_name, own.month, own.invoices, @double{own.amount} AS revenue,
       revenue / nullif(@double{sum(own.amount) OVER (PARTITION BY own.month)}, 0) AS share,
       @double{coalesce(prior.amount, 0)} AS previous_revenue,
       @double{sum(own.amount) OVER (PARTITION BY own.seller_name, year(own.month) ORDER BY own.month)} AS year_to_date
FROM monthly AS own
LEFT JOIN monthly AS prior
    ON prior.seller_name IS NOT DISTINCT FROM own.seller_name AND prior.month + INTERVAL 1 MONTH = own.month
