-- uses: intents, payments
SELECT event_id, i.user_id, intent_value::DOUBLE AS intent_value,
       count(tx_id) AS attempts,
       count(*) FILTER (status = 'completed') AS completed_txns,
       count(*) FILTER (status = 'failed') AS failed_txns,
       sum(if(status = 'completed', amount, 0))::DOUBLE AS settled_amount,
       CASE WHEN completed_txns > 1 THEN 'double_charged'
            WHEN completed_txns = 1 THEN 'settled'
            WHEN failed_txns > 0 THEN 'failed'
            WHEN attempts > 0 THEN 'unresolved'
            ELSE 'unpaid' END AS outcome
FROM intents i LEFT JOIN payments ON ext_id = event_id
GROUP BY event_id, i.user_id, intent_value
