-- uses: export_records, raw_keys
SELECT feed, record_key, count(*) AS records, min(file_id) AS first_file_id
FROM export_records ANTI JOIN raw_keys USING (feed, record_key)
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING bool_and(reasons IS NOT NULL)
