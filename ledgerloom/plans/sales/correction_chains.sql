WITH RECURSIVE lines AS (FROM @lines WHERE invoice_number IS NOT NULL),
documents AS (
    SELECT invoice_number, @exact_sum{item_total} AS total,
           min(reference_number) FILTER (reference_number IN (SELECT invoice_number FROM lines)) AS parent
    FROM lines GROUP BY invoice_number
), descent AS (
    SELECT invoice_number, invoice_number AS root_number, 0 AS depth, total FROM documents WHERE parent IS NULL
    UNION ALL
    SELECT documents.invoice_number, root_number, depth + 1, documents.total
    FROM descent JOIN documents ON parent = descent.invoice_number
)
SELECT invoice_number, root_number, depth, root_number IS NULL AS looped, @double{documents.total} AS amount,
       @double{sum(descent.total) OVER (PARTITION BY root_number)} AS chain_amount
FROM documents LEFT JOIN descent USING (invoice_number)
