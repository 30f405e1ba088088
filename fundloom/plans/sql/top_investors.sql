-- The five largest gross totals, with the details on each investor's earliest transaction.
SELECT investor_id, count(*) OVER investor AS transaction_count,
    round(sum(amount) OVER investor, 2)::DOUBLE AS total_invested_inr, state, city, age_group, gender
FROM exact_transactions
WINDOW investor AS (PARTITION BY investor_id)
QUALIFY 1 = row_number() OVER (
    investor ORDER BY transaction_date, state NULLS FIRST, city NULLS FIRST, age_group NULLS FIRST, gender NULLS FIRST
)
ORDER BY total_invested_inr DESC, investor_id
LIMIT 5
