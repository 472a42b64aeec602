-- uses: upsert_client_events, upsert_server_logs
WITH classed AS (
    SELECT tx_timestamp::DATE AS report_date,
           CASE status
               WHEN 'completed'
                   THEN if(ext_id IS NULL, 'unattributed_server_tx', 'confirmed_revenue')
               WHEN 'failed' THEN if(ext_id IS NULL, 'failed_unattributed', 'intent_but_failed')
           END AS revenue_class,
           amount::DECIMAL(18, 2) AS paid,
           ifnull(intent_value, 0)::DECIMAL(18, 2) AS declared
    FROM upsert_server_logs
    LEFT JOIN upsert_client_events ON event_id = ext_id AND event_name = 'purchase_intent'
)
SELECT report_date,
       if(grouping(revenue_class) = 1, 'TOTAL', revenue_class) AS reconciliation_status,
       count(*) AS tx_count, sum(paid)::DOUBLE AS server_revenue,
       sum(declared)::DOUBLE AS client_declared_revenue,
       sum(paid - declared)::DOUBLE AS revenue_delta
FROM classed
GROUP BY report_date, ROLLUP (revenue_class)
