-- Every raw NAV row with the first rule that it breaks.
SELECT *,
    CASE
        WHEN amfi_code IS NULL OR date IS NULL THEN 'bad_key'
        WHEN nav IS NULL OR NOT isfinite(nav) OR nav <= 0 THEN 'bad_nav'
        ELSE 'valid'
    END AS outcome
FROM (SELECT amfi_code, try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date, nav FROM nav_history)
