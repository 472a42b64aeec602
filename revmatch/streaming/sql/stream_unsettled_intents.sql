-- uses: intents, payments
SELECT event_id, i.user_id, event_timestamp, intent_value::DOUBLE AS intent_value,
       CASE WHEN count(tx_id) = 0 THEN 'no_payment' WHEN bool_or(status = 'failed') THEN 'failed'
            ELSE 'unresolved' END AS reason
FROM intents i
LEFT JOIN payments ON ext_id = event_id
    AND tx_timestamp BETWEEN event_timestamp AND event_timestamp + INTERVAL 1 HOUR
GROUP BY event_id, i.user_id, event_timestamp, intent_value
HAVING count(*) FILTER (status = 'completed') = 0
