-- uses: stg_client_events
SELECT stg_client_events.*, funnel_stage, funnel_order, channel_type, is_paid
FROM stg_client_events
LEFT JOIN dim_event_types USING (event_name)
LEFT JOIN dim_traffic_sources USING (traffic_source)
