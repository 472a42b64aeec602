-- Reconciles with and without the newest load, and takes the difference.
-- uses: raw_keys
WITH versions AS (
    SELECT unnest([true, false]) AS is_after, unnest([max(load_id), max(load_id) - 1]) AS up_to
    FROM raw_keys
), e AS (
    SELECT * REPLACE (intent_value::DECIMAL(18, 2) AS intent_value)
    FROM client_events JOIN versions ON load_id <= up_to
    QUALIFY row_number() OVER (PARTITION BY is_after, event_id ORDER BY load_id DESC) = 1
), p AS (
    SELECT * REPLACE (amount::DECIMAL(18, 2) AS amount)
    FROM server_logs JOIN versions ON load_id <= up_to
    QUALIFY row_number() OVER (PARTITION BY is_after, tx_id ORDER BY load_id DESC) = 1
), reconciled AS (
    SELECT p.is_after, tx_id, tx_timestamp, p.user_id, status, amount::DOUBLE AS server_amount,
           ext_id, event_id, event_timestamp AS client_timestamp,
           e.intent_value::DOUBLE AS intent_value, product_id,
           CASE status
               WHEN 'completed'
                   THEN if(ext_id IS NULL, 'unattributed_server_tx', 'confirmed_revenue')
               WHEN 'failed' THEN if(ext_id IS NULL, 'failed_unattributed', 'intent_but_failed')
           END AS reconciliation_status,
           (amount - ifnull(e.intent_value, 0))::DOUBLE AS amount_delta,
           tx_timestamp >= event_timestamp AS server_after_client,
           (floor(epoch(tx_timestamp) / 60) - floor(epoch(event_timestamp) / 60))::BIGINT
               AS lag_minutes,
           tx_timestamp::DATE AS report_date
    FROM p
    LEFT JOIN e ON e.is_after = p.is_after AND event_id = ext_id AND event_name = 'purchase_intent'
), earlier AS (
    SELECT * EXCLUDE is_after FROM reconciled WHERE NOT is_after
)
SELECT *, if(tx_id IN (SELECT tx_id FROM earlier), 'updated', 'inserted') AS change_type
FROM (SELECT * EXCLUDE is_after FROM reconciled WHERE is_after EXCEPT FROM earlier)
