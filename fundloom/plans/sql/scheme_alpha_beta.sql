-- Each scheme's returns regressed on those of its benchmark.
WITH changes AS (
    SELECT amfi_code, index_name, nav / lag(nav) OVER shared_days - 1 AS own,
        close / lag(close) OVER shared_days - 1 AS market
    FROM observed_navs AS navs
    JOIN cleaned_funds USING (amfi_code)
    JOIN observed_closes AS closes ON benchmark = index_name AND navs.date = closes.date
    WINDOW shared_days AS (PARTITION BY amfi_code ORDER BY navs.date)
)
SELECT amfi_code, index_name, count(own) AS return_count,
    if(count(DISTINCT market) > 1, regr_intercept(own, market) * 252 * 100, NULL) AS alpha_pct,
    if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
    100 * sqrt(252) * stddev_samp(own - market) AS tracking_error_pct
FROM changes
GROUP BY ALL
HAVING count(own) >= 3
