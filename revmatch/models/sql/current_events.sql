-- Staged events with their day, and their value in cents.
-- uses: stg_client_events
SELECT * REPLACE (intent_value::DECIMAL(18, 2) AS intent_value), event_timestamp::DATE AS event_date
FROM stg_client_events
