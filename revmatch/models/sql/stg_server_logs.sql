SELECT * EXCLUDE (load_id)
FROM server_logs
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY load_id DESC) = 1
