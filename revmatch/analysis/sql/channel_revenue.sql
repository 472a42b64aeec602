-- uses: current_events, payments
WITH views AS (
    SELECT user_id, event_timestamp, arg_min(traffic_source, event_id) AS traffic_source
    FROM current_events
    WHERE event_name = 'page_view' AND traffic_source IS NOT NULL
    GROUP BY user_id, event_timestamp
)
SELECT traffic_source, channel_type, is_paid, count(*) AS payments, sum(amount)::DOUBLE AS revenue,
       sum(if(ext_id IS NULL, amount, 0))::DOUBLE AS ghost_revenue
FROM payments p
ASOF LEFT JOIN views v ON v.user_id = p.user_id AND tx_timestamp >= event_timestamp
LEFT JOIN dim_traffic_sources USING (traffic_source)
WHERE status = 'completed'
GROUP BY ALL
