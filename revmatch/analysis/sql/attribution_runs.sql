-- uses: payments
WITH placed AS (
    SELECT *, ext_id IS NOT NULL AS linked,
           row_number() OVER (ORDER BY length(tx_id), tx_id) AS place,
           row_number() OVER (PARTITION BY linked ORDER BY length(tx_id), tx_id) AS place_in_kind
    FROM payments
)
SELECT arg_min(tx_id, place) AS first_tx_id, arg_max(tx_id, place) AS last_tx_id, linked,
       count(*) AS tx_count, sum(amount)::DOUBLE AS server_amount,
       min(tx_timestamp) AS first_tx_at, max(tx_timestamp) AS last_tx_at
FROM placed
GROUP BY linked, place - place_in_kind
