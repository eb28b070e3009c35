-- The double nearest to a decimal.
CAST(CAST($1 AS VARCHAR) AS DOUBLE)
