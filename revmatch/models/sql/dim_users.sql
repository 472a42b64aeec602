-- uses: current_events, int_user_transaction_summary
WITH counted AS (
    SELECT *, count(traffic_source) OVER (PARTITION BY user_id, traffic_source) AS visits
    FROM current_events
)
SELECT user_id,
       min(event_timestamp) AS first_event_at,
       max(event_timestamp) AS last_event_at,
       count(event_id) AS total_events,
       count(if(event_name = 'page_view', 1, NULL)) AS page_views,
       count(if(event_name = 'add_to_cart', 1, NULL)) AS add_to_cart_count,
       count(if(event_name = 'purchase_intent', 1, NULL)) AS purchase_intent_count,
       first(traffic_source ORDER BY visits DESC, traffic_source) AS primary_traffic_source,
       coalesce(max(COLUMNS('_txns|total_revenue|avg_tx_amount')), 0),
       max(COLUMNS('_tx_at')),
       count(event_id) > 0 AS has_client_activity,
       count(paid.total_txns) > 0 AS has_server_activity
FROM counted
FULL JOIN int_user_transaction_summary paid USING (user_id)
GROUP BY user_id
