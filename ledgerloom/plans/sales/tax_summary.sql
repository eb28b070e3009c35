WITH classes AS (
    SELECT product_code AS product_id, min(tax_classification) AS tax_classification
    FROM stg_products WHERE product_code <> '' GROUP BY product_code
)
SELECT @month{day} AS month, document_type, tax_classification, count(*) AS lines,
       @money{item_total} AS revenue, @money{item_tax} AS tax, @money{item_discount} AS discount,
       count(*) FILTER (item_tax = 0 AND item_total <> 0) AS untaxed_lines
FROM @lines LEFT JOIN classes USING (product_id)
GROUP BY ALL
