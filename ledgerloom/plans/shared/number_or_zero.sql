-- A number where one is given; 0 for a missing or null value.
(CASE WHEN @text{$1} IS NULL THEN 0 ELSE @number{$1} END)
