-- uses: matched_payments
SELECT intent_user_id AS user_id, count(*) AS matched_pairs,
       count(*) FILTER (tx_timestamp < client_timestamp) AS early_pairs,
       max(epoch_us(client_timestamp) - epoch_us(tx_timestamp)) // 60000000 AS minutes_ahead,
       early_pairs / matched_pairs AS early_share
FROM matched_payments
GROUP BY intent_user_id
HAVING early_pairs > 0
