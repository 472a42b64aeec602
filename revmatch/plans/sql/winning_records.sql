-- Each key's last accepted record in the export files.
-- uses: export_records
SELECT feed, record_key, record_timestamp, user_id, kind, money, load_id, file_id, record_no
FROM export_records
WHERE reasons IS NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, record_key ORDER BY load_id DESC, file_id DESC, record_no DESC) = 1
