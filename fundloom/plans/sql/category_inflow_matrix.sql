-- Every category in every month, with its one undisputed inflow.
SELECT category, month, if(count(DISTINCT net_inflow_crore) = 1, max(net_inflow_crore), NULL) AS net_inflow_crore,
    count(inflows.month) AS entry_count
FROM (
    SELECT category, unnest((SELECT list(DISTINCT month) FROM cleaned_category_inflows)) AS month
    FROM (SELECT DISTINCT category FROM cleaned_category_inflows)
)
LEFT JOIN cleaned_category_inflows AS inflows USING (category, month)
GROUP BY ALL
