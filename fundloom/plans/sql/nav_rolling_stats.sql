-- Moving mean, range and return of each filled series.
SELECT amfi_code, date,
    avg(nav) OVER (history ROWS 29 PRECEDING) AS avg_nav_30d,
    max(nav) OVER (history ROWS 364 PRECEDING) AS high_365d,
    min(nav) OVER (history ROWS 364 PRECEDING) AS low_365d,
    (nav / lag(nav, 365) OVER history - 1) * 100 AS return_365d_pct
FROM filled_navs
WINDOW history AS (PARTITION BY amfi_code ORDER BY date)
