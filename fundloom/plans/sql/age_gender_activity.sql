-- Transactions per age group and gender.
SELECT age_group, gender, count(*) AS txn_count
FROM cleaned_transactions
WHERE age_group IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
