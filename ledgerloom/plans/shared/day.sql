-- The date that the first 10 characters spell as year-month-day.
(CASE WHEN regexp_full_match(left($1, 10), '\d\d\d\d-\d\d?-\d\d?') AND left($1, 4) <> '0000'
      THEN TRY_CAST(left($1, 10) AS DATE) END)
