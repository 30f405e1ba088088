-- The scheme codes of every other dataset against those of the register.
WITH code_columns(dataset, code_column) AS (
    VALUES ('nav_history', 'amfi_code'), ('scheme_performance', 'amfi_code'), ('investor_transactions', 'amfi_code'),
        ('portfolio_holdings', 'amfi_code'), ('nav_requests', 'scheme_code'), ('nav_replies', 'scheme_code'),
        ('aum_by_fund_house', NULL), ('monthly_sip_inflows', NULL), ('category_inflows', NULL),
        ('industry_folio_count', NULL), ('benchmark_indices', NULL)
),
used(dataset, codes) AS (
    SELECT 'nav_history', list(amfi_code) FROM nav_history
    UNION ALL SELECT 'scheme_performance', list(amfi_code) FROM scheme_performance
    UNION ALL SELECT 'investor_transactions', list(amfi_code) FROM investor_transactions
    UNION ALL SELECT 'portfolio_holdings', list(amfi_code) FROM portfolio_holdings
    UNION ALL SELECT 'nav_requests', list(scheme_code) FROM nav_requests
    UNION ALL SELECT 'nav_replies', list(scheme_code) FROM nav_replies
),
both_sides AS (
    SELECT dataset, list_sort(list_distinct(coalesce(codes, []))) AS own,
        (SELECT list_sort(list_distinct(coalesce(list(amfi_code), []))) FROM fund_master) AS registered
    FROM used
),
compared AS (
    SELECT dataset, own, [code FOR code IN registered IF NOT list_contains(own, code)] AS missing,
        [code FOR code IN own IF NOT list_contains(registered, code)] AS extra
    FROM both_sides
)
SELECT dataset, if(code_column IS NULL, 'no_code_column', 'checked') AS status, code_column,
    len(own) AS distinct_codes, len(missing) AS missing_count, len(extra) AS extra_count,
    if(len(missing) = 0, '', array_to_string(missing[:10], ',')) AS missing_sample,
    if(len(extra) = 0, '', array_to_string(extra[:10], ',')) AS extra_sample
FROM code_columns
LEFT JOIN compared USING (dataset)
