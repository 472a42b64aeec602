-- Every payment beside its intent, with exact money.
-- uses: payments, intents
SELECT p.*, i.event_id, i.user_id AS intent_user_id, i.event_timestamp AS client_timestamp,
       i.intent_value, i.product_id,
       p.amount - ifnull(i.intent_value, 0) AS delta,
       (floor(epoch(p.tx_timestamp) / 60) - floor(epoch(i.event_timestamp) / 60))::BIGINT
           AS lag_minutes
FROM payments p
LEFT JOIN intents i ON i.event_id = p.ext_id
