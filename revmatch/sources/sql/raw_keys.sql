-- The key and load of every raw row of both feeds.
SELECT 'client_events' AS feed, event_id AS record_key, load_id FROM client_events
UNION ALL
SELECT 'server_logs', tx_id, load_id FROM server_logs
