-- Each year's transactions, with ids that continue from the years before.
SELECT year(transaction_date)::INT AS batch_year, count(*) AS row_count, count(*) AS distinct_ids,
    (sum(count(*)) OVER so_far - count(*) + 1)::BIGINT AS first_id, (sum(count(*)) OVER so_far)::BIGINT AS last_id,
    round(sum(amount), 2)::DOUBLE AS total_amount_inr
FROM exact_transactions
GROUP BY batch_year
WINDOW so_far AS (ORDER BY batch_year)
