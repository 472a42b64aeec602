-- uses: payments
SELECT user_id,
       count(*) AS total_txns,
       count(if(status = 'completed', 1, NULL)) AS completed_txns,
       count(if(status = 'failed', 1, NULL)) AS failed_txns,
       sum(if(status = 'completed', amount, NULL))::DOUBLE AS total_revenue,
       sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(*)) // (2 * count(*))) / 100
           AS avg_tx_amount,
       min(tx_timestamp) AS first_tx_at,
       max(tx_timestamp) AS last_tx_at
FROM payments
GROUP BY ALL
