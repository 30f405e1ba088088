-- The holdings that are loaded, without their ids.
SELECT *
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(portfolio_date, '^\d{4}-\d\d-\d\d') AS DATE) AS portfolio_date,
        if(isfinite(weight_pct), weight_pct, NULL) AS weight_pct,
        if(isfinite(market_value_cr), market_value_cr, NULL) AS market_value_cr,
        if(isfinite(current_price_inr), current_price_inr, NULL) AS current_price_inr
    )
    FROM portfolio_holdings
)
WHERE amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND portfolio_date IS NOT NULL
