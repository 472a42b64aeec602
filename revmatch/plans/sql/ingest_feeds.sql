-- uses: export_records, raw_keys
WITH stored AS (SELECT DISTINCT feed, record_key, true AS known FROM raw_keys)
SELECT feed, count(DISTINCT file_id) AS files,
       count(*) FILTER (record_no = 0) AS unreadable_files,
       count(*) FILTER (record_no > 0) AS records,
       count(reasons) FILTER (record_no > 0) AS rejected_records,
       count(DISTINCT record_key) FILTER (reasons IS NULL AND known IS NULL) AS keys_added,
       count(DISTINCT record_key) FILTER (reasons IS NULL AND known) AS keys_replaced,
       keys_added + (SELECT count(*) FROM stored WHERE feed = feeds.feed) AS rows_after
FROM (VALUES ('client_events'), ('server_logs')) feeds (feed)
LEFT JOIN (
    SELECT 'client_events' AS feed, file_id FROM client_event_files
    UNION ALL
    SELECT 'server_logs', file_id FROM server_log_files
) USING (feed)
LEFT JOIN export_records USING (feed, file_id)
LEFT JOIN stored USING (feed, record_key)
GROUP BY feeds.feed
