-- Cost against three-year return per rated scheme.
SELECT amfi_code, category, expense_ratio_pct, return_3yr_pct
FROM cleaned_performance
WHERE expense_ratio_pct IS NOT NULL AND category IS NOT NULL
