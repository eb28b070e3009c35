-- The good pages that follow each other from page 1.
(SELECT * FROM @answers
 WHERE len(results) > 0
 QUALIFY page = row_number() OVER (PARTITION BY run_id, entity ORDER BY page))
