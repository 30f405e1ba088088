-- The latest observed NAV on every calendar day of a scheme's history.
SELECT days.amfi_code, days.date, priced.nav, priced.date AS source_date
FROM (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM observed_navs
    GROUP BY amfi_code
) AS days
ASOF JOIN observed_navs AS priced ON days.amfi_code = priced.amfi_code AND days.date >= priced.date
