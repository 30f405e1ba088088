-- The scheme register with readable launch dates and finite numbers.
SELECT * REPLACE (
    try_cast(regexp_extract(launch_date, '^\d{4}-\d\d-\d\d') AS DATE) AS launch_date,
    if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct,
    if(isfinite(exit_load_pct), exit_load_pct, NULL) AS exit_load_pct
)
FROM fund_master
