-- The vendor's figures beside those derived from prices.
WITH recent AS (
    SELECT amfi_code, date, nav, previous_nav IS NOT NULL AS is_spike
    FROM observed_navs
    LEFT JOIN nav_price_spikes USING (amfi_code, date, nav)
    QUALIFY date >= max(date) OVER (PARTITION BY amfi_code) - INTERVAL 3 YEAR
),
risk AS (
    SELECT amfi_code, stddev_samp(change) * sqrt(252) * 100 AS std_dev_ann_pct, min(fall) * 100 AS max_drawdown_pct
    FROM (
        SELECT amfi_code, nav / lag(nav) OVER history - 1 AS change, nav / max(nav) OVER history - 1 AS fall
        FROM recent
        WHERE NOT is_spike
        WINDOW history AS (PARTITION BY amfi_code ORDER BY date)
    )
    GROUP BY amfi_code
),
derived AS (
    SELECT *
    FROM scheme_trailing_returns
    JOIN risk USING (amfi_code)
    JOIN (SELECT amfi_code, count(*) FILTER (is_spike) AS spike_days FROM recent GROUP BY amfi_code) USING (amfi_code)
    SEMI JOIN scheme_performance USING (amfi_code)
),
reported AS (
    SELECT amfi_code, figure, value FROM readable_returns
    UNION ALL
    SELECT amfi_code, figure, value
    FROM cleaned_performance UNPIVOT (value FOR figure IN (std_dev_ann_pct, max_drawdown_pct))
)
SELECT amfi_code, as_of, spike_days, figure, value AS reported, ours AS derived, value - ours AS gap
FROM (SELECT * FROM derived UNPIVOT INCLUDE NULLS (ours FOR figure IN (COLUMNS('_pct$'))))
LEFT JOIN reported USING (amfi_code, figure)
