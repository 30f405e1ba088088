-- The industry's monthly SIP inflow and its peak.
SELECT month, sip_inflow_crore, coalesce(sip_inflow_crore = max(sip_inflow_crore) OVER (), FALSE) AS is_peak
FROM cleaned_sip_inflows
ORDER BY month
