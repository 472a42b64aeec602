WITH deliveries AS (
    SELECT 'client_events' AS feed, event_id AS record_key, event_timestamp::DATE AS day, load_id
    FROM client_events
    UNION ALL
    SELECT 'server_logs', tx_id, tx_timestamp::DATE, load_id FROM server_logs
), schedule AS (
    SELECT feed, day - load_id::INT AS day_of_load_0
    FROM deliveries
    GROUP BY feed, day_of_load_0
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, day_of_load_0 DESC) = 1
), timed AS (
    SELECT DISTINCT feed, record_key, greatest(day_of_load_0 + load_id::INT - day, 0) AS days_late,
           load_id = min(load_id) OVER same_key AS is_first,
           load_id = max(load_id) OVER same_key AS is_last
    FROM deliveries JOIN schedule USING (feed)
    WINDOW same_key AS (PARTITION BY feed, record_key)
), counts AS (
    SELECT feed, days_late, count(*) FILTER (is_first) AS first_deliveries,
           count(*) FILTER (is_last) AS last_deliveries
    FROM timed
    WHERE is_first OR is_last
    GROUP BY ALL
)
SELECT *,
       sum(first_deliveries) OVER so_far / sum(first_deliveries) OVER whole AS share_arrived,
       sum(last_deliveries) OVER so_far / sum(last_deliveries) OVER whole AS share_final
FROM counts
WINDOW whole AS (PARTITION BY feed), so_far AS (PARTITION BY feed ORDER BY days_late)
