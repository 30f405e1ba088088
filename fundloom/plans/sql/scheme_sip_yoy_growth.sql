-- Each scheme's monthly SIP inflow against twelve months earlier.
WITH inflows AS (
    SELECT amfi_code, month, round(sum(amount), 2)::DOUBLE AS inflow
    FROM exact_transactions
    WHERE transaction_type = 'SIP'
    GROUP BY ALL
),
months AS (
    SELECT amfi_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM inflows
    GROUP BY amfi_code
)
SELECT amfi_code, month, coalesce(inflow, 0) AS sip_inflow_inr,
    lag(coalesce(inflow, 0), 12) OVER (PARTITION BY amfi_code ORDER BY month) AS prev_year_inflow_inr,
    (sip_inflow_inr - prev_year_inflow_inr) * 100 / nullif(prev_year_inflow_inr, 0) AS yoy_growth_pct
FROM months
LEFT JOIN inflows USING (amfi_code, month)
