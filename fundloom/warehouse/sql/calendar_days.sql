-- The date dimension.
SELECT date, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS day_of_week, dayname(date) AS day_name, monthname(date) AS month_name,
    (isodow(date) >= 6)::INT AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date)
