-- The five registered schemes with the most assets.
SELECT amfi_code, funds.scheme_name, funds.fund_house, aum_crore
FROM cleaned_funds AS funds
JOIN cleaned_performance USING (amfi_code)
ORDER BY aum_crore DESC NULLS LAST, amfi_code
LIMIT 5
