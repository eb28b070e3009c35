-- Truthiness as 1 or 0; null for a missing or null value.
(CASE WHEN @text{$1} IS NOT NULL THEN CAST(@truthy{$1} AS INTEGER) END)
