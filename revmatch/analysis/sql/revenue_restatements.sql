-- Replays the ledger as of every load.
WITH loads AS (
    SELECT DISTINCT load_id FROM server_logs
), days AS (
    SELECT DISTINCT tx_timestamp::DATE AS report_date FROM server_logs
), as_of AS (
    SELECT loads.load_id, tx_timestamp::DATE AS report_date, status,
           amount::DECIMAL(18, 2) AS amount
    FROM loads JOIN server_logs s ON s.load_id <= loads.load_id
    QUALIFY row_number() OVER (PARTITION BY loads.load_id, tx_id ORDER BY s.load_id DESC) = 1
), totals AS (
    SELECT report_date, load_id, count(*) FILTER (status = 'completed') AS txns,
           sum(if(status = 'completed', amount, 0)) AS settled
    FROM (FROM days, loads) LEFT JOIN as_of USING (report_date, load_id)
    GROUP BY ALL
)
SELECT report_date, load_id, txns AS completed_txns, settled::DOUBLE AS revenue,
       txns - lag(txns, 1, 0) OVER by_load AS txns_change,
       (settled - lag(settled, 1, 0) OVER by_load)::DOUBLE AS revenue_change
FROM totals
WINDOW by_load AS (PARTITION BY report_date ORDER BY load_id)
QUALIFY txns_change <> 0 OR revenue_change <> 0
