-- What cleaning drops, defaults and adds.
WITH prices AS (
    SELECT amfi_code, date, nav, count(*) AS copies FROM screened_navs WHERE outcome = 'valid' GROUP BY ALL
),
nav_counts AS (
    SELECT count(*) AS raw,
        count(*) FILTER (outcome = 'bad_key') AS bad_key,
        count(*) FILTER (outcome = 'bad_nav') AS bad_nav,
        (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM prices) AS duplicate,
        (SELECT count(*) FROM prices ANTI JOIN observed_navs USING (amfi_code, date)) AS conflict,
        (SELECT count(*) FROM filled_navs WHERE date > source_date) AS filled,
        (SELECT count(*) FROM filled_navs) AS loaded
    FROM screened_navs
),
transaction_counts AS (
    SELECT count(*) AS raw,
        count(*) FILTER (outcome = 'bad_amount') AS bad_amount,
        count(*) FILTER (outcome = 'bad_type') AS bad_type,
        count(*) FILTER (outcome = 'bad_key') AS bad_key,
        count(*) FILTER (outcome = 'loaded' AND kyc_status IS NULL) AS kyc_defaulted,
        count(*) FILTER (outcome = 'loaded') AS loaded
    FROM screened_transactions
),
performance_counts AS (
    SELECT count(*) AS raw,
        count(*) - (SELECT count(*) FROM readable_returns WHERE figure = 'return_1yr_pct') AS return_1yr_pct,
        count(*) - (SELECT count(*) FROM readable_returns WHERE figure = 'return_3yr_pct') AS return_3yr_pct,
        count(*) - (SELECT count(*) FROM readable_returns WHERE figure = 'return_5yr_pct') AS return_5yr_pct,
        count(*) - (SELECT count(*) FROM readable_returns WHERE figure = 'benchmark_3yr_pct') AS benchmark_3yr_pct,
        count(*) AS loaded
    FROM scheme_performance
)
SELECT 'nav_history' AS dataset, * FROM nav_counts UNPIVOT (row_count FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'investor_transactions', * FROM transaction_counts UNPIVOT (row_count FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'scheme_performance', * FROM performance_counts UNPIVOT (row_count FOR rule IN (COLUMNS(*)))
