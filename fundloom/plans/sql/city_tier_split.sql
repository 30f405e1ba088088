-- Number and share of transactions per city tier.
SELECT city_tier, count(*) AS txn_count, floor(count(*) * 1000 / sum(count(*)) OVER () + 0.5) / 10 AS share_pct
FROM cleaned_transactions
WHERE city_tier IS NOT NULL
GROUP BY city_tier
ORDER BY txn_count DESC, city_tier
