-- uses: upsert_client_events, winning_records, export_records
WITH adopted AS (
    SELECT record_key AS event_id,
           element ->> '$.properties.currency' AS currency,
           element ->> '$.properties.voucher' AS voucher,
           element ->> '$.properties."ab.group"' AS ab_group
    FROM export_records SEMI JOIN winning_records USING (feed, file_id, record_no)
    WHERE feed = 'client_events'
)
SELECT * FROM upsert_client_events LEFT JOIN adopted USING (event_id)
