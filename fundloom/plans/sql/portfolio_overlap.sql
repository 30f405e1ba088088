-- What the latest portfolios of two schemes of one fund house share.
WITH weights AS (
    SELECT fund_house, amfi_code, stock_symbol, sum(coalesce(weight_pct, 0)) AS weight
    FROM latest_holdings
    JOIN cleaned_funds USING (amfi_code)
    GROUP BY ALL
)
SELECT fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_stocks,
    sum(least(a.weight, b.weight)) AS overlap_pct
FROM weights AS a
JOIN weights AS b USING (fund_house, stock_symbol)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
