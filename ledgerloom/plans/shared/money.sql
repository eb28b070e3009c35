-- The exact sum of amounts in cents, as a double.
@double{@exact_sum{$1}}
