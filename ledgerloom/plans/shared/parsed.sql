-- JSON text as a JSON value; null if it is not valid.
(CASE WHEN json_valid($1) THEN CAST($1 AS JSON) END)
