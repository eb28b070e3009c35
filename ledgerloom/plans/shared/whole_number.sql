-- A number cut toward zero, a boolean as 1 or 0, or a string that spells an integer.
(CASE WHEN json_type($1) = 'VARCHAR' THEN TRY_CAST(regexp_extract(@non_blank{@text{$1}}, '^[+-]?\d+$') AS BIGINT)
      ELSE TRY_CAST(trunc(@number{$1}) AS BIGINT) END)
