-- A JSON number, or a string that spells a finite decimal number, as a double.
list_filter(
    [TRY_CAST(regexp_extract(@non_blank{@text{$1}}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
    lambda candidate: isfinite(candidate))[1]
