-- The eight heaviest sectors of equity portfolios, and the rest.
WITH ranked AS (
    SELECT sector, sum(coalesce(weight_pct, 0)::DECIMAL(28, 6)) AS weight,
        least(row_number() OVER (ORDER BY weight DESC, sector), 9)::INT AS sector_rank
    FROM cleaned_holdings
    JOIN cleaned_funds USING (amfi_code)
    WHERE category = 'Equity' AND sector IS NOT NULL
    GROUP BY sector
)
SELECT sector_rank, if(sector_rank = 9, 'Others', min(sector)) AS sector,
    100 * sum(weight)::DOUBLE / (SELECT nullif(sum(weight), 0)::DOUBLE FROM ranked) AS share_pct
FROM ranked
GROUP BY sector_rank
ORDER BY sector_rank
