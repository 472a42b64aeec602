-- Staged payments with their class, their day, and their amount in cents.
-- uses: stg_server_logs
SELECT * REPLACE (amount::DECIMAL(18, 2) AS amount),
       CASE status
           WHEN 'completed' THEN if(ext_id IS NULL, 'unattributed_server_tx', 'confirmed_revenue')
           WHEN 'failed' THEN if(ext_id IS NULL, 'failed_unattributed', 'intent_but_failed')
       END AS reconciliation_status,
       tx_timestamp::DATE AS report_date
FROM stg_server_logs
