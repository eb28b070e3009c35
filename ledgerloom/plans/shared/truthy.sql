-- False for a missing value, null, false, 0 and anything empty.
(CASE @kind{$1}
    WHEN 'object' THEN len(json_keys($1)) > 0
    WHEN 'array' THEN json_array_length($1) > 0
    WHEN 'string' THEN @text{$1} <> ''
    WHEN 'boolean' THEN @text{$1} = 'true'
    WHEN 'number' THEN TRY_CAST(@text{$1} AS DOUBLE) <> 0
    ELSE false END)
