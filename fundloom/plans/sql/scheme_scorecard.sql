-- One line per registered scheme, ranked within its sub-category.
SELECT amfi_code, funds.scheme_name, sub_category,
    (SELECT arg_max(nav, date) FROM filled_navs WHERE amfi_code = funds.amfi_code) AS latest_nav,
    (SELECT count(DISTINCT investor_id) FROM exact_transactions WHERE amfi_code = funds.amfi_code) AS investor_count,
    coalesce((SELECT round(sum(net_amount), 2) FROM exact_transactions WHERE amfi_code = funds.amfi_code), 0)::DOUBLE
        AS net_inflow_inr,
    (SELECT count(DISTINCT stock_symbol) FROM latest_holdings WHERE amfi_code = funds.amfi_code) AS stock_count,
    aum_crore, return_3yr_pct,
    CASE WHEN sub_category IS NOT NULL AND return_3yr_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY sub_category ORDER BY return_3yr_pct DESC NULLS LAST)
    END::INT AS peer_rank
FROM cleaned_funds AS funds
LEFT JOIN cleaned_performance USING (amfi_code)
