-- The total that a parsed page declares, if it is an integer.
(CASE WHEN json_type($1, '$.pagination.total_results') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST($1 ->> '$.pagination.total_results' AS BIGINT) END)
