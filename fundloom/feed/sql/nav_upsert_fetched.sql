-- The delivered NAVs after all runs have been merged in.
WITH per_run AS (
    SELECT scheme_code AS amfi_code, day, run_date, any_value(nav) AS price
    FROM fetched_records
    WHERE day IS NOT NULL AND nav > 0
    GROUP BY ALL
    HAVING count(DISTINCT nav) = 1
)
SELECT amfi_code, date, coalesce(fetched, delivered.nav) AS nav,
    CASE WHEN delivered.nav IS NULL THEN 'inserted' WHEN fetched <> delivered.nav THEN 'updated' ELSE 'kept' END
        AS change
FROM observed_navs AS delivered
FULL JOIN (SELECT amfi_code, day AS date, arg_max(price, run_date) AS fetched FROM per_run GROUP BY ALL)
    USING (amfi_code, date)
