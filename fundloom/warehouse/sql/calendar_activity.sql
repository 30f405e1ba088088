-- Every calendar day with its number of transactions.
SELECT *, (SELECT count(*) FROM cleaned_transactions WHERE transaction_date = days.date) AS txn_count
FROM calendar_days AS days
