-- uses: matched_payments
SELECT tx_id, ext_id, status, amount::DOUBLE AS server_amount,
       (amount - delta)::DOUBLE AS intent_value, delta::DOUBLE AS amount_delta,
       reconciliation_status, report_date
FROM matched_payments
WHERE reconciliation_status <> 'confirmed_revenue'
ORDER BY amount DESC, tx_id
LIMIT 25
