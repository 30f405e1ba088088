-- The correlation of daily returns for two schemes of one fund house.
WITH changes AS (
    SELECT fund_house, amfi_code, date, daily_return AS change
    FROM nav_daily_returns
    JOIN cleaned_funds USING (amfi_code)
    WHERE daily_return IS NOT NULL
)
SELECT fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_days,
    if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change), NULL) AS correlation
FROM changes AS a
JOIN changes AS b USING (fund_house, date)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
HAVING count(*) >= 2
