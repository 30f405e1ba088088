-- SIP investments per state.
SELECT state, sum(amount)::DOUBLE AS amount_inr
FROM exact_transactions
WHERE transaction_type = 'SIP' AND state IS NOT NULL
GROUP BY state
ORDER BY sum(amount) DESC, state
