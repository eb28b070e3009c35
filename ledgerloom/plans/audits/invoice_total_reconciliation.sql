SELECT invoice_id, @double{stated} AS invoice_total, @double{itemized} AS items_total, @double{paid} AS paid_total,
       @double{stated - itemized} AS items_gap, @double{stated - paid} AS balance,
       CASE WHEN stated IS NULL THEN 'no_total'
            WHEN stated <> itemized THEN 'items_differ'
            WHEN stated <> paid THEN 'balance_open'
            ELSE 'ok' END AS finding
FROM @balances
