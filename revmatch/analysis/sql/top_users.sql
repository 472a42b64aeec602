-- uses: payments
SELECT user_id, count(*) AS confirmed_txns, sum(amount)::DOUBLE AS confirmed_revenue
FROM payments
WHERE reconciliation_status = 'confirmed_revenue'
GROUP BY ALL
ORDER BY confirmed_txns DESC, user_id
LIMIT 10
