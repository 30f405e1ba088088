-- The rows and values of each foreign key that have no row in its dimension.
SELECT table_name, column_name, checked_rows, coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(len(list_distinct(orphans)), 0) AS orphan_keys
FROM (
    SELECT 'fact_nav', 'amfi_code', count(*),
        list(amfi_code::VARCHAR) FILTER (amfi_code NOT IN (SELECT amfi_code FROM cleaned_funds))
    FROM filled_navs
    UNION ALL
    SELECT 'fact_nav', 'date', count(*),
        list(date::VARCHAR) FILTER (date NOT IN (SELECT date FROM calendar_days))
    FROM filled_navs
    UNION ALL
    SELECT 'fact_transactions', 'amfi_code', count(*),
        list(amfi_code::VARCHAR) FILTER (amfi_code NOT IN (SELECT amfi_code FROM cleaned_funds))
    FROM cleaned_transactions
    UNION ALL
    SELECT 'fact_transactions', 'transaction_date', count(*),
        list(transaction_date::VARCHAR) FILTER (transaction_date NOT IN (SELECT date FROM calendar_days))
    FROM cleaned_transactions
    UNION ALL
    SELECT 'fact_performance', 'amfi_code', count(*),
        list(amfi_code::VARCHAR) FILTER (amfi_code NOT IN (SELECT amfi_code FROM cleaned_funds))
    FROM cleaned_performance
    UNION ALL
    SELECT 'fact_aum', 'date', count(*),
        list(date::VARCHAR) FILTER (date NOT IN (SELECT date FROM calendar_days))
    FROM cleaned_aum
    UNION ALL
    SELECT 'portfolio_holdings', 'amfi_code', count(*),
        list(amfi_code::VARCHAR) FILTER (amfi_code NOT IN (SELECT amfi_code FROM cleaned_funds))
    FROM cleaned_holdings
    UNION ALL
    SELECT 'portfolio_holdings', 'portfolio_date', count(*),
        list(portfolio_date::VARCHAR) FILTER (portfolio_date NOT IN (SELECT date FROM calendar_days))
    FROM cleaned_holdings
    UNION ALL
    SELECT 'benchmark_indices', 'date', count(*),
        list(date::VARCHAR) FILTER (date NOT IN (SELECT date FROM calendar_days))
    FROM cleaned_indices
) AS checks (table_name, column_name, checked_rows, orphans)
