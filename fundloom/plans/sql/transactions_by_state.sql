-- Number, total and mean of transactions per state.
SELECT state, count(*) AS total_transactions, round(sum(amount), 2)::DOUBLE AS total_amount_inr,
    floor((sum(amount) * 100)::DOUBLE / count(*) + 0.5) / 100 AS avg_amount_inr
FROM exact_transactions
GROUP BY ALL
ORDER BY total_amount_inr DESC, state NULLS FIRST
