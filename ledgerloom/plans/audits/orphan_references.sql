WITH lines AS @lines,
named AS (
    SELECT 'customer' AS kind, customer_id AS orphan_value, invoice_id, item_total FROM lines
    UNION ALL SELECT 'product', product_id, invoice_id, item_total FROM lines
), known (kind, orphan_value) AS (
    SELECT 'customer', customer_id FROM stg_customers UNION SELECT 'product', product_code FROM stg_products
), orphans AS (
    SELECT kind, orphan_value, count(*) AS lines, count(DISTINCT invoice_id) AS invoices, @money{item_total} AS revenue
    FROM named ANTI JOIN known USING (kind, orphan_value)
    WHERE orphan_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (FROM known WHERE known.kind = orphans.kind
                  AND lower(trim(known.orphan_value, ' ')) = lower(trim(orphans.orphan_value, ' '))) AS loose_match
FROM orphans
