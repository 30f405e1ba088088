-- The stored vendor figures.
SELECT * EXCLUDE (scheme_name, fund_house, category, plan) FROM cleaned_performance
