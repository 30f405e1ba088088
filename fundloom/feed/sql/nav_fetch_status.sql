-- The outcome for every requested scheme and run.
SELECT scheme_code, run_date,
    CASE WHEN attempt IS NULL THEN 'failed' WHEN len(elements) > 0 THEN 'ok' ELSE 'empty' END AS status,
    coalesce(attempt, 3) AS attempts, coalesce(len(elements), 0) AS record_count
FROM (SELECT scheme_code, unnest((SELECT list(DISTINCT run_date) FROM nav_replies)) AS run_date FROM nav_requests)
LEFT JOIN deciding_replies USING (scheme_code, run_date)
