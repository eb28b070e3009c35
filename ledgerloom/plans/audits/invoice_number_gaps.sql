WITH serials AS (
    SELECT DISTINCT TRY_CAST(digits AS BIGINT) AS serial
    FROM (SELECT regexp_extract(invoice_number, '[0-9]+$') AS digits FROM stg_invoices)
    WHERE length(digits) BETWEEN 1 AND 18
)
SELECT serial + 1 AS gap_start, next - 1 AS gap_end, next - serial - 1 AS missing
FROM (SELECT serial, lead(serial) OVER (ORDER BY serial) AS next FROM serials)
WHERE next > serial + 1
