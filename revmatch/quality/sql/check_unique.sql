-- uses: raw_keys
SELECT feed AS table_name, if(feed = 'client_events', 'event_id', 'tx_id') AS column_name,
       record_key AS key_value, count(*) AS n_records
FROM raw_keys
GROUP BY ALL
HAVING n_records > 1
