-- A double rounded by its exact binary value.
CAST(printf('%.2f', $1) AS DOUBLE)
