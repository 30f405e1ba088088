-- Every field of the ten datasets as CSV text. The column field is null where that text stands for a missing value.
WITH records (dataset, row_id, cells) AS (
    SELECT 'fund_master', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fund_master) AS record
    UNION ALL
    SELECT 'nav_history', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM nav_history) AS record
    UNION ALL
    SELECT 'investor_transactions', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM investor_transactions) AS record
    UNION ALL
    SELECT 'scheme_performance', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM scheme_performance) AS record
    UNION ALL
    SELECT 'aum_by_fund_house', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM aum_by_fund_house) AS record
    UNION ALL
    SELECT 'monthly_sip_inflows', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM monthly_sip_inflows) AS record
    UNION ALL
    SELECT 'category_inflows', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM category_inflows) AS record
    UNION ALL
    SELECT 'industry_folio_count', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM industry_folio_count) AS record
    UNION ALL
    SELECT 'portfolio_holdings', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM portfolio_holdings) AS record
    UNION ALL
    SELECT 'benchmark_indices', row_number() OVER (), to_json(record)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM benchmark_indices) AS record
)
SELECT *, if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-nan', 'NULL', 'null'), NULL, text) AS field,
    CASE WHEN regexp_full_match(text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|inf) *')
        THEN try_cast(text AS DOUBLE)
    END AS number
FROM (
    SELECT dataset, row_id, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS text,
        generate_subscripts(json_keys(cells), 1)::INT AS column_position
    FROM records
)
