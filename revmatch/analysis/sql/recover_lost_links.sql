-- uses: intents, payments
WITH unclaimed AS (
    SELECT * FROM intents ANTI JOIN payments ON ext_id = event_id
), proposals AS (
    SELECT tx_id, p.user_id, amount::DOUBLE AS server_amount, count(i.event_id) AS candidates,
           first(i.event_id ORDER BY event_timestamp DESC, i.event_id) AS event_id
    FROM payments p
    LEFT JOIN unclaimed i ON i.user_id = p.user_id AND intent_value = amount
        AND event_timestamp BETWEEN tx_timestamp - INTERVAL 1 HOUR AND tx_timestamp
    WHERE ext_id IS NULL
    GROUP BY tx_id, p.user_id, amount
)
SELECT *, count(event_id) OVER (PARTITION BY event_id) > 1 AS contested FROM proposals
