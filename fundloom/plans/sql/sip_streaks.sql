-- Unbroken runs of monthly instalments. A run's number is the count of breaks up to it.
WITH marked AS (
    SELECT *, month > lag(month) OVER (PARTITION BY investor_id, amfi_code ORDER BY month) + INTERVAL 1 MONTH AS broke,
        max(month) OVER () AS latest_month
    FROM exact_transactions
    WHERE transaction_type = 'SIP'
)
SELECT investor_id, amfi_code, min(month) AS start_month, max(month) AS end_month,
    count(DISTINCT month)::INT AS month_count, count(*) AS instalment_count,
    round(sum(amount), 2)::DOUBLE AS total_amount_inr, bool_or(month = latest_month) AS is_running
FROM (SELECT *, count(*) FILTER (broke) OVER (PARTITION BY investor_id, amfi_code ORDER BY month) AS run FROM marked)
GROUP BY investor_id, amfi_code, run
