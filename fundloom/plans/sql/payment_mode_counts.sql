-- Transactions per payment mode.
SELECT payment_mode, count(*) AS txn_count FROM cleaned_transactions WHERE payment_mode IS NOT NULL GROUP BY ALL
