-- The periods in which an investor's profile stayed the same.
WITH days AS (
    SELECT investor_id, transaction_date AS valid_from, state, city, age_group, kyc_status,
        [state, city, age_group, kyc_status] AS profile
    FROM cleaned_transactions
    QUALIFY row_number() OVER (PARTITION BY investor_id, valid_from ORDER BY state, city, age_group, kyc_status) = 1
),
changes AS (
    SELECT * FROM days QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY investor_id ORDER BY valid_from)
)
SELECT investor_id, valid_from, lead(valid_from) OVER (PARTITION BY investor_id ORDER BY valid_from) - 1 AS valid_to,
    state, city, age_group, kyc_status
FROM changes
