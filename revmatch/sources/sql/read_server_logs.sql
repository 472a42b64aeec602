-- uses: export_records
SELECT file_id, record_no, load_id, record_key AS tx_id, record_timestamp AS tx_timestamp, user_id,
       kind AS status, money AS amount, element ->> '$.meta.ext_id' AS ext_id
FROM export_records
WHERE feed = 'server_logs' AND record_no > 0
