-- Box-plot statistics of the Sharpe ratio per risk grade.
WITH placed AS (
    SELECT risk_grade, sharpe_ratio AS value,
        quantile_cont(sharpe_ratio, 0.25) OVER peers AS q1,
        quantile_cont(sharpe_ratio, 0.5) OVER peers AS median,
        quantile_cont(sharpe_ratio, 0.75) OVER peers AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cleaned_performance
    WHERE sharpe_ratio IS NOT NULL AND risk_grade IN ('Low', 'Moderate', 'High')
    WINDOW peers AS (PARTITION BY risk_grade)
)
SELECT risk_grade, count(*) AS scheme_count, q1, median, q3, least(min(value) FILTER (inside), q1) AS whisker_low,
    greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY risk_grade, q1, median, q3
ORDER BY list_position(['Low', 'Moderate', 'High'], risk_grade)
