-- Number and share of transactions per age group.
SELECT age_group, count(*) AS txn_count, floor(count(*) * 1000 / sum(count(*)) OVER () + 0.5) / 10 AS share_pct
FROM cleaned_transactions
WHERE age_group IS NOT NULL
GROUP BY age_group
ORDER BY age_group
