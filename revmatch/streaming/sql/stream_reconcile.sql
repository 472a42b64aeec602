-- uses: stream_dedup
WITH first_payments AS (
    SELECT * FROM server_logs QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id) = 1
)
SELECT tx_id, tx_timestamp, p.user_id, status, amount::DECIMAL(18, 2)::DOUBLE AS server_amount,
       ext_id, event_id, event_timestamp AS client_timestamp,
       e.intent_value::DECIMAL(18, 2)::DOUBLE AS intent_value,
       CASE status
           WHEN 'completed' THEN if(ext_id IS NULL, 'unattributed_server_tx', 'confirmed_revenue')
           WHEN 'failed' THEN if(ext_id IS NULL, 'failed_unattributed', 'intent_but_failed')
       END AS reconciliation_status,
       (amount::DECIMAL(18, 2) - ifnull(e.intent_value, 0)::DECIMAL(18, 2))::DOUBLE AS amount_delta,
       tx_timestamp >= event_timestamp AS server_after_client
FROM first_payments p
LEFT JOIN stream_dedup e ON event_id = ext_id AND event_name = 'purchase_intent'
    AND event_timestamp BETWEEN tx_timestamp - INTERVAL 1 HOUR AND tx_timestamp + INTERVAL 1 HOUR
