-- uses: read_server_logs, winning_records
WITH batch AS (
    SELECT * EXCLUDE (file_id, record_no)
    FROM read_server_logs
    SEMI JOIN (FROM winning_records WHERE feed = 'server_logs') USING (file_id, record_no)
)
SELECT * FROM server_logs ANTI JOIN batch USING (tx_id)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
UNION ALL BY NAME
SELECT * FROM batch
