-- uses: read_client_events, winning_records
WITH batch AS (
    SELECT * EXCLUDE (file_id, record_no)
    FROM read_client_events
    SEMI JOIN (FROM winning_records WHERE feed = 'client_events') USING (file_id, record_no)
)
SELECT * FROM client_events ANTI JOIN batch USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC) = 1
UNION ALL BY NAME
SELECT * FROM batch
