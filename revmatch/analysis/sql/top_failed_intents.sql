-- uses: matched_payments
SELECT tx_id, ext_id, user_id, status, amount::DOUBLE AS server_amount,
       intent_value::DOUBLE AS intent_value, reconciliation_status, report_date
FROM matched_payments
WHERE status = 'failed' AND ext_id IS NOT NULL
ORDER BY amount DESC, tx_id
LIMIT 10
