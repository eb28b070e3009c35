-- The elements of a JSON array as a list; empty for any other value.
(CASE WHEN json_type($1) = 'ARRAY' THEN json_extract($1, '$[*]') ELSE [] END)
