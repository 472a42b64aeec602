-- uses: payments, current_events
WITH dark AS (
    SELECT date_trunc('hour', tx_timestamp) AS hour, count(*) AS txns,
           count(*) FILTER (ext_id IS NULL) AS unlinked,
           sum(if(status = 'completed' AND ext_id IS NULL, amount, 0)) AS lost
    FROM payments
    GROUP BY ALL
    HAVING txns >= 2 AND 10 * unlinked >= 9 * txns
), outages AS (
    SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end,
           sum(txns)::BIGINT AS tx_count, sum(unlinked)::BIGINT AS unlinked_count,
           sum(lost)::DOUBLE AS unattributed_revenue
    FROM (SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS stretch FROM dark)
    GROUP BY stretch
)
SELECT *, (SELECT count(*) FROM current_events
           WHERE event_timestamp >= outage_start AND event_timestamp < outage_end) AS event_count
FROM outages
