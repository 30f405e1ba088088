-- The correlation matrix of daily returns among the ten lowest codes.
WITH chosen AS (
    SELECT amfi_code, left(scheme_name, 30) AS label
    FROM (SELECT DISTINCT amfi_code FROM observed_navs ORDER BY amfi_code LIMIT 10)
    LEFT JOIN cleaned_funds USING (amfi_code)
),
changes AS (SELECT * FROM nav_daily_returns SEMI JOIN chosen USING (amfi_code) WHERE daily_return IS NOT NULL),
pairs AS (
    SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, corr(a.daily_return, b.daily_return) AS correlation
    FROM changes AS a
    JOIN changes AS b USING (date)
    GROUP BY ALL
    HAVING count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
),
cells AS (
    SELECT amfi_code AS code_a, label AS label_a, unnest((SELECT list(amfi_code) FROM chosen)) AS code_b FROM chosen
)
SELECT code_a, code_b, label_a, chosen.label AS label_b, correlation
FROM cells
JOIN chosen ON chosen.amfi_code = code_b
LEFT JOIN pairs USING (code_a, code_b)
