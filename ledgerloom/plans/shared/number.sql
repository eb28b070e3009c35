-- An amount, or a boolean as 1 or 0.
(CASE WHEN json_type($1) = 'BOOLEAN' THEN CAST(@text{$1} = 'true' AS DOUBLE) ELSE @amount{$1} END)
