WITH events_by_column AS (
    SELECT 'client_events' AS table_name,
           ['event_id', 'user_id', 'event_name', 'url', 'traffic_source', 'product_id',
            'intent_value', 'event_timestamp'] AS names,
           [event_id, user_id, event_name, url, traffic_source, product_id] AS texts,
           intent_value AS number, event_timestamp AS time, load_id
    FROM (SELECT 1) LEFT JOIN client_events ON true
), payments_by_column AS (
    SELECT 'server_logs', ['tx_id', 'user_id', 'status', 'ext_id', 'amount', 'tx_timestamp'],
           [tx_id, user_id, status, ext_id], amount, tx_timestamp, load_id
    FROM (SELECT 1) LEFT JOIN server_logs ON true
), cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(texts) AS text, number, time, load_id
    FROM (FROM events_by_column UNION ALL FROM payments_by_column)
), typed AS (
    SELECT * REPLACE (if(column_name IN ('intent_value', 'amount'), number, NULL) AS number,
                      if(column_name LIKE '%timestamp', time, NULL) AS time)
    FROM cells
)
SELECT table_name, column_name,
       count(load_id) AS row_count,
       row_count - count(text) - count(number) - count(time) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) + count(DISTINCT time) AS distinct_count,
       min(text) AS min_text, max(text) AS max_text,
       min(number) AS min_number, max(number) AS max_number,
       min(time) AS min_time, max(time) AS max_time
FROM typed
GROUP BY table_name, column_name
