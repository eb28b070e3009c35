-- The JSON type of a value; 'missing' if there is none.
(CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      ELSE coalesce(replace(lower(json_type($1)), 'varchar', 'string'), 'missing') END)
