-- A JSON string unchanged and any other value as compact JSON.
json_extract_string($1, '$')
