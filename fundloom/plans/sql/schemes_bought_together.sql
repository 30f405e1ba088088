-- The pairs of schemes with at least five buyers in common.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY amfi_code) AS buyers
    FROM (SELECT DISTINCT investor_id, amfi_code FROM cleaned_transactions WHERE transaction_type != 'Redemption')
)
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_buyers,
    a.buyers AS buyers_a, b.buyers AS buyers_b,
    count(*) / a.buyers AS confidence_a, count(*) / b.buyers AS confidence_b,
    count(*) * (SELECT count(DISTINCT investor_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a
JOIN bought AS b ON a.investor_id = b.investor_id AND a.amfi_code < b.amfi_code
GROUP BY a.amfi_code, b.amfi_code, a.buyers, b.buyers
HAVING count(*) >= 5
