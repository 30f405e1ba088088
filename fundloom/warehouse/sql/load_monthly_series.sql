-- The figures of the three monthly tables, one per row.
SELECT 'monthly_sip_inflows' AS table_name, month, NULL::VARCHAR AS category, measure, value
FROM cleaned_sip_inflows UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (month))))
UNION ALL
SELECT 'category_inflows', month, category, 'net_inflow_crore', net_inflow_crore
FROM cleaned_category_inflows
UNION ALL
SELECT 'industry_folio_count', month, NULL, measure, value
FROM cleaned_folios UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (month))))
