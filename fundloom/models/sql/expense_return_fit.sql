-- The least-squares line of three-year return on expense ratio, per category.
SELECT category, count(*) AS scheme_count,
    if(count(*) >= 3 AND count(DISTINCT cost) > 1, regr_slope(value, cost), NULL) AS slope,
    avg(value) - slope * avg(cost) AS intercept,
    if(slope IS NOT NULL AND count(DISTINCT value) > 1, corr(value, cost) ^ 2, NULL) AS r_squared
FROM (SELECT amfi_code, category, expense_ratio_pct AS cost FROM scheme_performance)
JOIN readable_returns USING (amfi_code)
WHERE figure = 'return_3yr_pct' AND category IS NOT NULL AND cost BETWEEN 0.1 AND 2.5
GROUP BY category
