-- uses: matched_payments
SELECT tx_id, ext_id, client_timestamp, tx_timestamp, lag_minutes
FROM matched_payments
WHERE tx_timestamp < client_timestamp
