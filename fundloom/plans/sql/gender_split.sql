-- Number and share of transactions per gender.
SELECT gender, count(*) AS txn_count, floor(count(*) * 1000 / sum(count(*)) OVER () + 0.5) / 10 AS share_pct
FROM cleaned_transactions
WHERE gender IS NOT NULL
GROUP BY gender
ORDER BY txn_count DESC, gender
