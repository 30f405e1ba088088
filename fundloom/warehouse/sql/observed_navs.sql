-- One NAV per scheme and day on which all valid rows agree.
SELECT amfi_code, date, any_value(nav) AS nav
FROM screened_navs
WHERE outcome = 'valid'
GROUP BY amfi_code, date
HAVING count(DISTINCT nav) = 1
