-- Flows and investors by year, month and fund category, with subtotals.
SELECT ['category', 'month', 'year', 'total'][bit_count(grouping(year, month, category)) + 1] AS grain,
    year, month, category,
    round(sum(greatest(net_amount, 0)), 2)::DOUBLE AS inflow_inr,
    round(sum(greatest(-net_amount, 0)), 2)::DOUBLE AS outflow_inr,
    round(sum(net_amount), 2)::DOUBLE AS net_inflow_inr,
    count(DISTINCT investor_id) AS investor_count
FROM (
    SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
        coalesce(category, 'Unknown') AS category, investor_id, net_amount
    FROM exact_transactions
    LEFT JOIN cleaned_funds USING (amfi_code)
)
GROUP BY ROLLUP (year, month, category)
HAVING count(*) > 0
