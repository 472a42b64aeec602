-- uses: export_elements
WITH sent AS (
    SELECT element ->> 'event_name' AS event_name, load_id,
           unnest(json_keys(element, '$.properties')) AS property_key,
           unnest(json_type(element, '$.properties.*')) AS value_type
    FROM export_elements
    WHERE feed = 'client_events' AND json_type(element, '$.properties') = 'OBJECT'
)
SELECT event_name, property_key, count(*) AS records,
       count(*) FILTER (value_type = 'NULL') AS null_values,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id,
       property_key IN ('url', 'source', 'product_id', 'value') AS is_loaded
FROM sent
GROUP BY ALL
