-- The records of the latest run.
SELECT scheme_code, scheme_name, date, nav FROM fetched_records WHERE run_date = (SELECT max(run_date) FROM nav_replies)
