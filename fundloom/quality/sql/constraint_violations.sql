-- The raw rows that break each rule of the warehouse.
WITH parsed AS (
    SELECT dataset, row_id, column_name,
        CASE
            WHEN column_name LIKE '%date' THEN try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d') AS DATE)::VARCHAR
            WHEN column_name = 'month'
                THEN if(regexp_full_match(text, '\d{4}-\d\d?'), try_cast(text || '-01' AS DATE), NULL)::VARCHAR
            WHEN column_name IN ('nav', 'amount_inr') THEN if(isfinite(number), text, NULL)
            ELSE lower(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        END AS value
    FROM raw_fields
),
rules (dataset, required, key) AS (VALUES
    ('fund_master', ['amfi_code', 'fund_house', 'scheme_name'], ['amfi_code']),
    ('nav_history', ['amfi_code', 'date', 'nav'], ['amfi_code', 'date']),
    ('investor_transactions', ['investor_id', 'transaction_date', 'amfi_code', 'transaction_type', 'amount_inr'], NULL),
    ('scheme_performance', ['amfi_code'], ['amfi_code']),
    ('aum_by_fund_house', ['date', 'fund_house'], NULL),
    ('monthly_sip_inflows', ['month'], ['month']),
    ('industry_folio_count', ['month'], ['month']),
    ('category_inflows', ['month', 'category'], NULL),
    ('portfolio_holdings', ['amfi_code', 'stock_symbol', 'portfolio_date'], NULL),
    ('benchmark_indices', ['date', 'index_name'], NULL)
),
whole_keys AS (
    SELECT dataset, list(value ORDER BY column_name) AS key_value
    FROM parsed
    JOIN rules USING (dataset)
    WHERE list_contains(key, column_name)
    GROUP BY dataset, row_id
    HAVING count(value) = count(*)
)
SELECT dataset, 'not_null' AS rule, column_name, count(row_id) - count(value) AS violations
FROM (SELECT dataset, unnest(required) AS column_name FROM rules)
LEFT JOIN parsed USING (dataset, column_name)
GROUP BY ALL
UNION ALL
SELECT 'investor_transactions', 'allowed_values', column_name, count(*) FILTER (NOT list_contains(allowed, value))
FROM (VALUES
    ('transaction_type', ['sip', 'lumpsum', 'redemption']),
    ('kyc_status', ['verified', 'pending'])
) AS domains (column_name, allowed)
LEFT JOIN parsed USING (column_name)
GROUP BY column_name
UNION ALL
SELECT dataset, 'primary_key', array_to_string(key, ','), count(key_value) - count(DISTINCT key_value)
FROM rules
LEFT JOIN whole_keys USING (dataset)
WHERE key IS NOT NULL
GROUP BY dataset, key
