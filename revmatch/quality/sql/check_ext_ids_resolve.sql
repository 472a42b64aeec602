-- uses: payments, intents
SELECT tx_id, ext_id, status, amount::DOUBLE AS server_amount
FROM payments ANTI JOIN intents ON event_id = ext_id
WHERE ext_id IS NOT NULL
