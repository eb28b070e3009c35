-- The exact sum of amounts in cents, null counting as 0.
coalesce(sum(@cents{$1}), 0)
