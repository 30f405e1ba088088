-- The industry's SIP figures for the months that are reported once.
SELECT *
FROM (
    SELECT * REPLACE (
        if(regexp_full_match(month, '\d{4}-\d\d?'), try_cast(month || '-01' AS DATE), NULL) AS month,
        if(isfinite(sip_inflow_crore), sip_inflow_crore, NULL) AS sip_inflow_crore,
        if(isfinite(active_sip_accounts_crore), active_sip_accounts_crore, NULL) AS active_sip_accounts_crore,
        if(isfinite(new_sip_accounts_lakh), new_sip_accounts_lakh, NULL) AS new_sip_accounts_lakh,
        if(isfinite(sip_aum_lakh_crore), sip_aum_lakh_crore, NULL) AS sip_aum_lakh_crore,
        if(isfinite(yoy_growth_pct), yoy_growth_pct, NULL) AS yoy_growth_pct
    )
    FROM monthly_sip_inflows
)
WHERE month IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY month) = 1
