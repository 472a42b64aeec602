-- uses: fct_revenue_summary, top_anomalies
SELECT 'summary' AS section,
       row_number() OVER (ORDER BY report_date, reconciliation_status NULLS LAST)::INT AS ordinal,
       report_date::VARCHAR AS report_date, reconciliation_status AS label, NULL AS tx_id,
       NULL AS decision_id, tx_count, server_revenue AS server_amount,
       client_declared_revenue AS client_amount, revenue_delta AS delta
FROM fct_revenue_summary
UNION ALL
SELECT 'anomaly', row_number() OVER (ORDER BY server_amount DESC, tx_id)::INT, report_date::VARCHAR,
       reconciliation_status, tx_id, NULL, NULL, server_amount, intent_value, amount_delta
FROM top_anomalies
UNION ALL
SELECT 'decision', row_number() OVER (ORDER BY decision_id)::INT, NULL, title, NULL, decision_id,
       NULL, NULL, NULL, NULL
FROM decision_log
WHERE tag IN ('MODEL', 'AUDIT', 'INFRA')
