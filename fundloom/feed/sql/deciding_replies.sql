-- The first successful attempt for each requested scheme and run.
SELECT *
FROM successful_replies
JOIN nav_requests USING (scheme_code)
QUALIFY attempt = min(attempt) OVER (PARTITION BY scheme_code, run_date)
