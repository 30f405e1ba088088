-- The money that each investor has in each sector.
SELECT investor_id, sector, sum(value_inr * weight_pct / 100) AS exposure_inr,
    count(DISTINCT amfi_code) AS scheme_count,
    100 * exposure_inr / sum(exposure_inr) OVER (PARTITION BY investor_id) AS share_pct
FROM investor_positions
JOIN latest_holdings USING (amfi_code)
WHERE value_inr > 0 AND weight_pct > 0
GROUP BY investor_id, sector
