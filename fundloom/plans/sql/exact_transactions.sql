-- The cleaned transactions with their month, and their amount as an exact decimal, unsigned and signed.
SELECT *, date_trunc('month', transaction_date)::DATE AS month, amount_inr::DECIMAL(28, 6) AS amount,
    if(transaction_type = 'Redemption', -amount, amount) AS net_amount
FROM cleaned_transactions
