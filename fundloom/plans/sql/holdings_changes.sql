-- Each snapshot against the scheme's previous one.
WITH steps AS (
    SELECT amfi_code, portfolio_date AS new_date,
        lag(portfolio_date) OVER (PARTITION BY amfi_code ORDER BY portfolio_date) AS previous_date
    FROM (SELECT DISTINCT amfi_code, portfolio_date FROM cleaned_holdings)
),
stocks AS (
    SELECT amfi_code, new_date, previous_date, stock_symbol, bool_or(portfolio_date = new_date) AS held_now,
        bool_or(portfolio_date = previous_date) AS held_before,
        sum(if(portfolio_date = new_date, 1, -1) * coalesce(weight_pct, 0)) AS moved
    FROM steps
    JOIN cleaned_holdings USING (amfi_code)
    WHERE portfolio_date BETWEEN previous_date AND new_date
    GROUP BY ALL
)
SELECT amfi_code, new_date AS portfolio_date, previous_date, count(*) FILTER (NOT held_before) AS entered_count,
    count(*) FILTER (NOT held_now) AS exited_count, count(*) FILTER (held_now AND held_before) AS kept_count,
    round(sum(abs(moved)) / 2, 6) AS turnover_pct
FROM stocks
GROUP BY ALL
