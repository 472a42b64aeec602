-- uses: stg_client_events, stg_server_logs
WITH names AS (
    SELECT 'stg_client_events' AS model, event_name FROM stg_client_events
    UNION ALL
    SELECT 'dim_event_types', event_name FROM dim_event_types
)
SELECT model, 'event_name' AS column_name, event_name AS bad_value, count(*) AS n_records
FROM names WHERE event_name NOT IN ('page_view', 'add_to_cart', 'purchase_intent') GROUP BY ALL
UNION ALL
SELECT 'stg_server_logs', 'status', status, count(*)
FROM stg_server_logs WHERE status NOT IN ('completed', 'failed') GROUP BY status
