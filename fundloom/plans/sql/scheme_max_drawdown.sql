-- Each scheme's deepest fall from an earlier high.
WITH falls AS (
    SELECT amfi_code, date, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak, (nav / peak - 1) * 100 AS fall
    FROM observed_navs
),
worst AS (
    SELECT amfi_code AS code, fall, peak, if(fall < 0, date, NULL) AS trough
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY fall, date) = 1
)
SELECT code AS amfi_code, fall AS max_drawdown_pct,
    (SELECT min(date) FROM observed_navs WHERE amfi_code = code AND date <= trough AND nav = peak) AS peak_date,
    trough AS trough_date,
    (SELECT min(date) FROM observed_navs WHERE amfi_code = code AND date > trough AND nav >= peak) AS recovery_date
FROM worst
