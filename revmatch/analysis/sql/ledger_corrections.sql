WITH deliveries AS (
    SELECT DISTINCT * REPLACE (amount::DECIMAL(18, 2) AS amount) FROM server_logs
)
SELECT now.tx_id, now.load_id, was.load_id AS previous_load_id,
       concat_ws(',',
           if(now.tx_timestamp <> was.tx_timestamp, 'tx_timestamp', NULL),
           if(now.user_id <> was.user_id, 'user_id', NULL),
           if(now.status <> was.status, 'status', NULL),
           if(now.amount <> was.amount, 'amount', NULL),
           if(now.ext_id IS DISTINCT FROM was.ext_id, 'ext_id', NULL)) AS changed_columns,
       was.status AS previous_status, now.status,
       (if(now.status = 'completed', now.amount, 0) - if(was.status = 'completed', was.amount, 0))
           ::DOUBLE AS settled_change
FROM deliveries now
ASOF JOIN deliveries was ON was.tx_id = now.tx_id AND now.load_id > was.load_id
WHERE changed_columns <> ''
