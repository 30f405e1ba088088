-- Each scheme's last run that brought records.
SELECT scheme_code, run_date, scheme_name, count(*) AS record_count, count(nav) AS nav_count, fsum(nav) AS nav_sum
FROM fetched_records
GROUP BY scheme_code, run_date, scheme_name
QUALIFY run_date = max(run_date) OVER (PARTITION BY scheme_code)
