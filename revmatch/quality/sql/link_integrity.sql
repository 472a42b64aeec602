-- uses: matched_payments
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS claims
    FROM matched_payments WHERE event_id IS NOT NULL
)
SELECT count(*) AS matched_pairs,
       count(*) FILTER (amount = intent_value) AS exact_amount_matches,
       count(*) FILTER (tx_timestamp < client_timestamp) AS causality_violations,
       count(*) FILTER (user_id <> intent_user_id) AS user_mismatches,
       count(DISTINCT event_id) FILTER (claims > 1) AS shared_intents,
       min(lag_minutes) AS min_lag_minutes, max(lag_minutes) AS max_lag_minutes
FROM pairs
