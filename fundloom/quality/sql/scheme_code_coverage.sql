-- The codes that only the register or only the NAV history has.
SELECT amfi_code, 'missing_in_history' AS finding, 0::BIGINT AS history_rows
FROM fund_master
ANTI JOIN nav_history USING (amfi_code)
UNION ALL
SELECT amfi_code, 'extra_in_history', count(*)
FROM nav_history
ANTI JOIN fund_master USING (amfi_code)
WHERE amfi_code IS NOT NULL
GROUP BY amfi_code
