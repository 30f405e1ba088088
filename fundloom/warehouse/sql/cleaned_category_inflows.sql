-- The category inflows that are loaded, without their ids.
SELECT *
FROM (
    SELECT * REPLACE (
        if(regexp_full_match(month, '\d{4}-\d\d?'), try_cast(month || '-01' AS DATE), NULL) AS month,
        if(isfinite(net_inflow_crore), net_inflow_crore, NULL) AS net_inflow_crore
    )
    FROM category_inflows
)
WHERE month IS NOT NULL AND category IS NOT NULL
