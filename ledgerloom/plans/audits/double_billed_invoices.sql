WITH contents AS (
    SELECT invoice_id, list_sort(list((customer_id, day, product_id, item_quantity, item_total))) AS content,
           @money{item_total} AS amount
    FROM @lines
    WHERE day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id, min(invoice_id) OVER alike AS group_id, count(*) OVER alike AS group_size, amount
FROM contents
WINDOW alike AS (PARTITION BY content)
QUALIFY group_size > 1
