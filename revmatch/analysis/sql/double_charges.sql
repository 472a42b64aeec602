-- uses: matched_payments
SELECT tx_id, event_id, user_id, amount::DOUBLE AS server_amount,
       first(tx_id) OVER in_order AS first_tx_id,
       lag_minutes - first(lag_minutes) OVER in_order AS minutes_later
FROM matched_payments
WHERE event_id IS NOT NULL AND status = 'completed'
WINDOW in_order AS (PARTITION BY event_id ORDER BY tx_timestamp, tx_id)
QUALIFY row_number() OVER in_order > 1
