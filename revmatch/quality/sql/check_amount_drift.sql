-- uses: matched_payments
SELECT tx_id, ext_id, amount::DOUBLE AS server_amount, intent_value::DOUBLE AS intent_value,
       delta::DOUBLE AS amount_delta
FROM matched_payments
WHERE status = 'completed' AND ext_id IS NOT NULL AND delta NOT BETWEEN -0.01 AND 0.01
