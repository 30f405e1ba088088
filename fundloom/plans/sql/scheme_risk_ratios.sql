-- Annualised volatility, Sharpe ratio and Sortino ratio over trading days.
SELECT amfi_code, count(change) AS return_count, 100 * stddev_samp(change) * sqrt(252) AS std_dev_ann_pct,
    sqrt(252) * avg(change) / nullif(stddev_samp(change), 0) AS sharpe_ratio,
    if(count(change) >= 2, sqrt(252) * avg(change) / sqrt(sum(change ^ 2) FILTER (change < 0) / count(change)), NULL)
        AS sortino_ratio
FROM (SELECT amfi_code, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS change FROM observed_navs)
GROUP BY amfi_code
