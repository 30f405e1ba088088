-- Box-plot statistics of SIP amounts per age group.
WITH placed AS (
    SELECT age_group, amount_inr AS value,
        quantile_cont(amount_inr, 0.25) OVER peers AS q1,
        quantile_cont(amount_inr, 0.5) OVER peers AS median,
        quantile_cont(amount_inr, 0.75) OVER peers AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cleaned_transactions
    WHERE transaction_type = 'SIP' AND age_group IS NOT NULL
    WINDOW peers AS (PARTITION BY age_group)
)
SELECT age_group, count(*) AS txn_count, q1, median, q3, least(min(value) FILTER (inside), q1) AS whisker_low,
    greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY age_group, q1, median, q3
ORDER BY age_group
