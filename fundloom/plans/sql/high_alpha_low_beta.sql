-- The registered schemes with an alpha above 1 and a beta below 1.
SELECT amfi_code, funds.scheme_name, alpha, beta, sharpe_ratio, return_3yr_pct, return_5yr_pct
FROM cleaned_funds AS funds
JOIN cleaned_performance USING (amfi_code)
WHERE alpha > 1 AND beta < 1
ORDER BY alpha DESC, amfi_code
