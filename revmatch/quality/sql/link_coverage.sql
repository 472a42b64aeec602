-- uses: current_events, payments
SELECT event_name, count(DISTINCT event_id) AS events,
       count(DISTINCT ext_id) AS referenced_events,
       count(*) FILTER (tx_id IS NULL) AS unreferenced_events,
       count(tx_id) AS referring_payments
FROM current_events LEFT JOIN payments ON ext_id = event_id
GROUP BY ALL
