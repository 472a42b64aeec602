-- uses: export_records
SELECT feed, file_id, record_no, reasons FROM export_records WHERE reasons IS NOT NULL
