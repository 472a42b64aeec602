-- uses: stg_client_events
SELECT event_name, count(*) AS events FROM stg_client_events GROUP BY ALL
