-- Compound annual returns up to each scheme's last NAV.
WITH moments AS (
    SELECT amfi_code, benchmark, as_of, years, (as_of - to_years(years))::DATE AS day
    FROM (SELECT amfi_code, max(date) AS as_of, unnest([0, 1, 3]) AS years FROM observed_navs GROUP BY amfi_code)
    JOIN cleaned_funds USING (amfi_code)
),
prices AS (
    SELECT moments.amfi_code, as_of, list(nav ORDER BY years) AS navs, list(close ORDER BY years) AS closes
    FROM moments
    ASOF LEFT JOIN observed_navs AS own ON moments.amfi_code = own.amfi_code AND day >= own.date
    ASOF LEFT JOIN observed_closes AS market ON benchmark = index_name AND day >= market.date
    GROUP BY ALL
)
SELECT amfi_code, as_of, (navs[1] / navs[2] - 1) * 100 AS return_1yr_pct,
    (cbrt(navs[1] / navs[3]) - 1) * 100 AS return_3yr_pct, (cbrt(closes[1] / closes[3]) - 1) * 100 AS benchmark_3yr_pct
FROM prices
