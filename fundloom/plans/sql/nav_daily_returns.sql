-- Each filled NAV against that of the calendar day before.
SELECT amfi_code, date, nav, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
FROM filled_navs
