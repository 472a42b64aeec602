-- uses: current_events, payments
WITH activity AS (
    SELECT *, event_date AS activity_date
    FROM current_events LEFT JOIN dim_traffic_sources USING (traffic_source)
    UNION ALL BY NAME
    SELECT *, report_date AS activity_date FROM payments
), counted AS (
    SELECT *,
           count(traffic_source) OVER (PARTITION BY user_id, activity_date, traffic_source)
               AS visits,
           count(channel_type) OVER (PARTITION BY user_id, activity_date, channel_type) AS touches
    FROM activity
)
SELECT user_id, activity_date,
       count(if(event_name = 'page_view', 1, NULL)) AS page_views,
       count(if(event_name = 'add_to_cart', 1, NULL)) AS add_to_cart_count,
       count(DISTINCT if(event_name = 'add_to_cart', product_id, NULL)) AS unique_products_carted,
       count(if(event_name = 'purchase_intent', 1, NULL)) AS purchase_intent_count,
       count(DISTINCT if(event_name = 'purchase_intent', product_id, NULL))
           AS unique_products_intented,
       ifnull(sum(if(event_name = 'purchase_intent', intent_value, 0)), 0)::DOUBLE
           AS total_intent_value,
       first(traffic_source ORDER BY visits DESC, traffic_source) AS primary_traffic_source,
       first(channel_type ORDER BY touches DESC, channel_type) AS primary_channel_type,
       bool_or(is_paid IS TRUE) AS any_paid_session,
       count(tx_id) AS total_txns,
       count(if(status = 'completed', 1, NULL)) AS completed_txns,
       count(if(status = 'failed', 1, NULL)) AS failed_txns,
       sum(if(status = 'completed', amount, 0))::DOUBLE AS server_revenue,
       page_views > 0 AS had_page_view,
       add_to_cart_count > 0 AS had_add_to_cart,
       purchase_intent_count > 0 AS had_purchase_intent,
       completed_txns > 0 AS had_conversion
FROM counted
GROUP BY user_id, activity_date
