-- The transactions that are loaded, without their ids.
SELECT * EXCLUDE (outcome) REPLACE (coalesce(kyc_status, 'Pending') AS kyc_status)
FROM screened_transactions
WHERE outcome = 'loaded'
