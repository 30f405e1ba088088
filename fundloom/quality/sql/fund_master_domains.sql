-- The distinct values of the register's four classifying columns.
SELECT role, column_name, value, count(*) OVER (PARTITION BY role) AS distinct_count
FROM (
    SELECT DISTINCT column_name, value
    FROM fund_master UNPIVOT (value FOR column_name IN (fund_house, category, sub_category, risk_category))
)
JOIN (VALUES
    ('fund_houses', 'fund_house'),
    ('categories', 'category'),
    ('sub_categories', 'sub_category'),
    ('risk_grades', 'risk_category')
) AS roles (role, column_name) USING (column_name)
ORDER BY role, value
