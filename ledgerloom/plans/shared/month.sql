-- The first day of a date's month.
CAST(date_trunc('month', $1) AS DATE)
