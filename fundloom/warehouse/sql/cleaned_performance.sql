-- The vendor's rows with finite numbers, and 0 for a return that cannot be read.
SELECT scheme_performance.* REPLACE (
    coalesce(figures['return_1yr_pct'], 0) AS return_1yr_pct,
    coalesce(figures['return_3yr_pct'], 0) AS return_3yr_pct,
    coalesce(figures['return_5yr_pct'], 0) AS return_5yr_pct,
    coalesce(figures['benchmark_3yr_pct'], 0) AS benchmark_3yr_pct,
    if(isfinite(alpha), alpha, NULL) AS alpha,
    if(isfinite(beta), beta, NULL) AS beta,
    if(isfinite(sharpe_ratio), sharpe_ratio, NULL) AS sharpe_ratio,
    if(isfinite(sortino_ratio), sortino_ratio, NULL) AS sortino_ratio,
    if(isfinite(std_dev_ann_pct), std_dev_ann_pct, NULL) AS std_dev_ann_pct,
    if(isfinite(max_drawdown_pct), max_drawdown_pct, NULL) AS max_drawdown_pct,
    if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore,
    if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct
)
FROM scheme_performance
LEFT JOIN (
    SELECT amfi_code, map_from_entries(list((figure, value))) AS figures FROM readable_returns GROUP BY amfi_code
) USING (amfi_code)
