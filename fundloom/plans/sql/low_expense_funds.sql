-- The schemes that charge less than 1%.
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct
FROM cleaned_funds
WHERE expense_ratio_pct < 1
ORDER BY expense_ratio_pct, amfi_code
