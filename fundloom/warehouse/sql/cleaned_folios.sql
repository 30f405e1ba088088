-- The industry's folio counts for the months that are reported once.
SELECT *
FROM (
    SELECT * REPLACE (
        if(regexp_full_match(month, '\d{4}-\d\d?'), try_cast(month || '-01' AS DATE), NULL) AS month,
        if(isfinite(total_folios_crore), total_folios_crore, NULL) AS total_folios_crore,
        if(isfinite(equity_folios_crore), equity_folios_crore, NULL) AS equity_folios_crore,
        if(isfinite(debt_folios_crore), debt_folios_crore, NULL) AS debt_folios_crore,
        if(isfinite(hybrid_folios_crore), hybrid_folios_crore, NULL) AS hybrid_folios_crore,
        if(isfinite(others_folios_crore), others_folios_crore, NULL) AS others_folios_crore
    )
    FROM industry_folio_count
)
WHERE month IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY month) = 1
