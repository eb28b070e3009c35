-- An amount rounded to cents, halves away from zero.
CAST(CAST($1 AS VARCHAR) AS DECIMAL(30, 2))
