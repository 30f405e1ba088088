-- Every transaction once for each rule that it breaks.
WITH screened AS (
    SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, kyc_status,
        CASE transaction_type WHEN 'SIP' THEN min_sip_amount WHEN 'Lumpsum' THEN min_lumpsum_amount END AS minimum,
        (launch_date - transaction_date)::INT AS early
    FROM cleaned_transactions
    LEFT JOIN cleaned_funds USING (amfi_code)
)
SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, rule,
    if(rule = 'below_minimum', round((minimum - amount_inr)::DECIMAL(30, 9), 2)::DOUBLE, NULL) AS shortfall_inr,
    if(rule = 'before_launch', early, NULL) AS days_early
FROM screened, (VALUES ('below_minimum'), ('before_launch'), ('kyc_pending')) AS rules(rule)
WHERE CASE rule
    WHEN 'below_minimum' THEN amount_inr < minimum
    WHEN 'before_launch' THEN early > 0
    ELSE kyc_status = 'Pending'
END
