-- uses: matched_payments
SELECT tx_id, event_id, report_date, amount::DOUBLE AS server_amount,
       intent_value::DOUBLE AS intent_value,
       CASE WHEN event_id IS NULL THEN 'dangling_link'
            WHEN bool_or(status = 'completed') OVER in_order THEN 'already_paid'
            WHEN bool_or(status = 'completed') OVER (PARTITION BY event_id) THEN 'paid_on_retry'
            WHEN lead(tx_id) OVER in_order IS NOT NULL THEN 'retried'
            ELSE 'abandoned' END AS cause
FROM matched_payments
WHERE ext_id IS NOT NULL
WINDOW in_order AS (PARTITION BY event_id ORDER BY tx_timestamp, tx_id)
QUALIFY status = 'failed'
