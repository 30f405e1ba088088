-- Active investors per starting month and month since.
WITH purchases AS (SELECT * FROM exact_transactions WHERE transaction_type IN ('SIP', 'Lumpsum')),
members AS (
    SELECT investor_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases
    GROUP BY investor_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT investor_id) AS active_investors, cohort_size, 100 * active_investors / cohort_size AS retention_pct
FROM purchases
JOIN members USING (investor_id)
GROUP BY cohort_month, months_since, cohort_size
