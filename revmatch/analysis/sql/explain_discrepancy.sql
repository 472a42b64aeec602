-- uses: payments
SELECT tx_id, user_id, ext_id, amount::DOUBLE AS server_amount, reconciliation_status, report_date,
       abs(amount - 200)::DOUBLE AS distance
FROM payments
WHERE reconciliation_status <> 'confirmed_revenue'
ORDER BY distance, tx_id
LIMIT 10
