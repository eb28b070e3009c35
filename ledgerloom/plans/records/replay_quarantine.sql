WITH invoices AS @records{invoice_records}, checked AS (
    SELECT 'customers' AS entity, record_id, fetched_at, @customer_fault AS reason,
           IF(@kind{doc} = 'object', doc ->> 'id', NULL) AS entity_id, 1 AS held_back
    FROM @records{customer_records}
    UNION ALL
    SELECT 'products', record_id, fetched_at, @product_fault, IF(@kind{doc} = 'object', doc ->> 'id', NULL), 1
    FROM @records{product_records}
    UNION ALL
    SELECT 'invoices', record_id, fetched_at, reason, IF(@kind{doc} = 'object', @non_blank{doc ->> 'id'}, NULL),
           len(list_filter(@item_faults, lambda fault: fault IS NULL)) - bad_pos
    FROM @checked_invoices{invoices}
), judged AS (
    SELECT *,
           CASE WHEN reason = 'not_object' THEN 'unrepairable'
                WHEN EXISTS (
                    FROM checked AS sound
                    WHERE sound.reason IS NULL AND sound.entity = reject.entity AND sound.entity_id = reject.entity_id
                      AND (sound.fetched_at, sound.record_id) > (reject.fetched_at, reject.record_id)
                ) THEN 'superseded'
                ELSE 'repaired' END AS outcome
    FROM checked AS reject
    WHERE reason IS NOT NULL
)
SELECT entity, record_id, reason, entity_id, outcome,
       CAST(IF(outcome = 'repaired', held_back, 0) AS BIGINT) AS rows_recovered
FROM judged
