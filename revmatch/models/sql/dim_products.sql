-- uses: current_events
WITH flagged AS (
    SELECT product_id,
           if(event_name = 'add_to_cart', user_id, NULL) AS carter,
           if(event_name = 'purchase_intent', user_id, NULL) AS buyer,
           if(event_name = 'purchase_intent', (intent_value * 100)::HUGEINT, NULL) AS cents
    FROM current_events
    WHERE product_id IS NOT NULL
)
SELECT product_id,
       count(carter) AS total_add_to_cart,
       count(DISTINCT carter) AS unique_users_carted,
       count(buyer) AS total_purchase_intents,
       count(DISTINCT buyer) AS unique_users_intented,
       ifnull(sum(cents), 0) / 100 AS total_intent_value,
       ifnull(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))), 0)
           / 100 AS avg_intent_value,
       (2000 * count(buyer) + count(carter)) // (2 * nullif(count(carter), 0)) / 1000
           AS cart_to_intent_rate
FROM flagged
GROUP BY product_id
