-- The industry's folio count and its milestone months.
SELECT month, total_folios_crore, month IN ('2022-01-01', '2023-10-01', '2025-12-01') AS is_milestone
FROM cleaned_folios
ORDER BY month
