-- uses: payments
SELECT user_id, count(*) AS total_txns,
       count(if(status = 'completed', 1, NULL)) AS completed_txns,
       count(if(status = 'failed', 1, NULL)) AS failed_txns,
       sum(if(status = 'completed', amount, 0))::DOUBLE AS total_revenue,
       sum(if(status = 'completed' AND ext_id IS NULL, amount, 0))::DOUBLE AS ghost_revenue,
       max(tx_timestamp) AS last_tx_at
FROM payments
GROUP BY ALL
