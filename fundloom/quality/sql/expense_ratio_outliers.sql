-- The schemes with an unusual expense ratio.
SELECT amfi_code, scheme_name, expense_ratio_pct
FROM cleaned_performance
WHERE expense_ratio_pct NOT BETWEEN 0.1 AND 2.5
