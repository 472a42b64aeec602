-- uses: matched_payments
SELECT tx_id, tx_timestamp, user_id, status, amount::DOUBLE AS server_amount, ext_id, event_id,
       client_timestamp, intent_value::DOUBLE AS intent_value, product_id, reconciliation_status,
       delta::DOUBLE AS amount_delta, tx_timestamp >= client_timestamp AS server_after_client,
       lag_minutes, report_date
FROM matched_payments
