-- The rows of each scheme's latest snapshot.
SELECT * FROM cleaned_holdings QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)
