-- How much of each scheme's daily series is filled.
SELECT amfi_code, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (date = source_date) AS observed_days, count(*) FILTER (date > source_date) AS filled_days,
    max(date - source_date)::INT AS longest_gap_days, min(nav) AS min_nav, max(nav) AS max_nav
FROM filled_navs
GROUP BY amfi_code
