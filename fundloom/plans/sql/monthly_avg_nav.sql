-- Each registered scheme's mean NAV per month.
SELECT amfi_code, scheme_name, left(date::VARCHAR, 7) AS nav_month,
    floor((sum(nav::DECIMAL(28, 8)) * 10000)::DOUBLE / count(*) + 0.5) / 10000 AS avg_nav
FROM filled_navs
JOIN cleaned_funds USING (amfi_code)
GROUP BY ALL
ORDER BY scheme_name, nav_month, amfi_code
