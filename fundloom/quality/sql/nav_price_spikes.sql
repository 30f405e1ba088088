-- The NAVs that are at least three times above or below both their neighbours.
SELECT amfi_code, date, nav, lag(nav) OVER history AS previous_nav, lead(nav) OVER history AS next_nav
FROM observed_navs
WINDOW history AS (PARTITION BY amfi_code ORDER BY date)
QUALIFY (nav >= 3 * previous_nav AND nav >= 3 * next_nav) OR (3 * nav <= previous_nav AND 3 * nav <= next_nav)
