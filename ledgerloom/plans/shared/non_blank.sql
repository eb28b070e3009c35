-- Text without surrounding Unicode white space; null if nothing is left.
nullif(regexp_replace($1, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
