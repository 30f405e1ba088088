-- The vendor's return figures that are finite decimal numbers, one per row.
SELECT amfi_code, figure, try_cast(text AS DOUBLE) AS value
FROM scheme_performance UNPIVOT (text FOR figure IN (return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct))
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(text AS DOUBLE))
