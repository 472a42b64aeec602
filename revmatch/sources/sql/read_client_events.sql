-- uses: export_records
SELECT file_id, record_no, load_id, record_key AS event_id, record_timestamp AS event_timestamp,
       user_id, kind AS event_name,
       element ->> '$.properties.url' AS url,
       element ->> '$.properties.source' AS traffic_source,
       element ->> '$.properties.product_id' AS product_id,
       money AS intent_value
FROM export_records
WHERE feed = 'client_events' AND record_no > 0
