-- A JSON number or boolean as a double; 0 for anything else, numeric strings included.
coalesce(CASE WHEN json_type($1) <> 'VARCHAR' THEN @number{$1} END, 0)
