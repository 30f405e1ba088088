-- The industry's SIP inflow against the report twelve rows earlier.
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY month) AS place FROM cleaned_sip_inflows)
SELECT now.month, now.sip_inflow_crore, earlier.sip_inflow_crore AS prev_year_inflow_crore,
    round((now.sip_inflow_crore / nullif(earlier.sip_inflow_crore, 0) * 100 - 100)::DECIMAL(28, 9), 2)::DOUBLE
        AS calculated_yoy_growth_pct,
    now.yoy_growth_pct AS source_yoy_growth_pct
FROM numbered AS now
LEFT JOIN numbered AS earlier ON earlier.place = now.place - 12
ORDER BY now.month
