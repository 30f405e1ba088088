-- Number, total and mean of transactions per age group and gender.
SELECT age_group, gender, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_amount_inr,
    floor((sum(amount) * 100)::DOUBLE / count(*) + 0.5) / 100 AS avg_amount_inr
FROM exact_transactions
GROUP BY ALL
ORDER BY age_group NULLS FIRST, gender NULLS FIRST
