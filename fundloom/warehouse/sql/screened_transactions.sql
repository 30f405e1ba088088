-- Every raw transaction, standardised, with the first rule that it breaks.
SELECT *,
    CASE
        WHEN amount_inr IS NULL OR amount_inr <= 0 THEN 'bad_amount'
        WHEN transaction_type IS NULL THEN 'bad_type'
        WHEN investor_id IS NULL OR amfi_code IS NULL OR transaction_date IS NULL THEN 'bad_key'
        ELSE 'loaded'
    END AS outcome
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d') AS DATE) AS transaction_date,
        CASE lower(regexp_replace(transaction_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption'
        END AS transaction_type,
        CASE lower(regexp_replace(kyc_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            WHEN 'verified' THEN 'Verified' WHEN 'pending' THEN 'Pending'
        END AS kyc_status,
        if(isfinite(amount_inr), amount_inr, NULL) AS amount_inr,
        if(isfinite(annual_income_lakh), annual_income_lakh, NULL) AS annual_income_lakh
    )
    FROM investor_transactions
)
