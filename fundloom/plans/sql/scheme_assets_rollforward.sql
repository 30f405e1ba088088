-- Each scheme's month-end assets and folios, and the flows and market movement between them.
WITH month_ends AS (
    SELECT amfi_code, date_trunc('month', date)::DATE AS month, max(date) AS valued_on, arg_max(nav, date) AS price
    FROM filled_navs
    GROUP BY ALL
),
held AS (
    SELECT ends.amfi_code, month, valued_on, price, investor_id, fsum(units) AS units,
        fsum(if(transaction_date >= month AND units > 0, amount_inr, 0)) AS bought,
        fsum(if(transaction_date >= month AND units < 0, amount_inr, 0)) AS sold
    FROM month_ends AS ends
    JOIN transaction_units AS orders ON ends.amfi_code = orders.amfi_code AND transaction_date <= valued_on
    WHERE nav IS NOT NULL
    GROUP BY ALL
),
rolled AS (
    SELECT amfi_code, month, valued_on, fsum(bought) AS inflow, fsum(sold) AS outflow, fsum(units) * price AS closing,
        count(*) FILTER (round(units, 6) > 0) AS folio_count,
        lag(closing, 1, 0) OVER (PARTITION BY amfi_code ORDER BY month) AS opening
    FROM held
    GROUP BY amfi_code, month, valued_on, price
)
SELECT amfi_code, month, valued_on,
    round(round(opening, 9), 2) AS opening_inr,
    round(round(inflow, 9), 2) AS inflow_inr,
    round(round(outflow, 9), 2) AS outflow_inr,
    round(round(closing - opening - inflow + outflow, 9), 2) AS market_gain_inr,
    round(round(closing, 9), 2) AS closing_inr,
    folio_count
FROM rolled
