-- The parts of a name joined by spaces, or any other value as text.
(CASE WHEN json_type($1) = 'ARRAY'
      THEN coalesce(list_aggregate(json_extract_string($1, '$[*]'), 'string_agg', ' '), '')
      ELSE coalesce(@text{$1}, '') END)
