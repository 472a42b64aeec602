-- uses: current_events, payments, peak_daily_total
SELECT 'source' AS section, 'client_events' AS label, count(*) AS row_count, NULL::DOUBLE AS amount
FROM client_events
UNION ALL SELECT 'source', 'server_logs', count(*), NULL FROM server_logs
UNION ALL SELECT 'loaded', 'client_events', count(*), NULL FROM current_events
UNION ALL SELECT 'loaded', 'server_logs', count(*), NULL FROM payments
UNION ALL SELECT 'event_type', event_name, count(*), NULL FROM current_events GROUP BY event_name
UNION ALL SELECT 'tx_status', status, count(*), NULL FROM payments GROUP BY status
UNION ALL SELECT 'class', reconciliation_status, count(*), sum(amount)::DOUBLE
          FROM payments GROUP BY reconciliation_status
UNION ALL SELECT 'peak_day', 'TOTAL', NULL, peak.peak_daily_total FROM peak_daily_total peak
UNION ALL (
    SELECT 'anomaly', tx_id, 1, amount::DOUBLE
    FROM payments
    WHERE reconciliation_status <> 'confirmed_revenue'
    ORDER BY amount DESC, tx_id
    LIMIT 15
)
