-- Stocks, entries, mean weight and market value per sector.
SELECT sector, count(DISTINCT stock_symbol) AS unique_stocks_count, count(*) AS total_holdings_entries,
    round((sum(weight_pct::DECIMAL(28, 6)) * 100)::DOUBLE / count(weight_pct)) / 100 AS avg_weight_pct,
    round(sum(market_value_cr::DECIMAL(28, 6)), 2)::DOUBLE AS total_market_value_cr
FROM cleaned_holdings
GROUP BY ALL
ORDER BY total_market_value_cr DESC NULLS LAST, sector NULLS FIRST
