-- uses: intents, payments
WITH completed AS (
    SELECT * FROM payments WHERE status = 'completed'
), pairs AS (
    SELECT event_id, tx_id,
           CASE WHEN i.user_id <> p.user_id THEN 'other_user'
                WHEN event_date <> report_date THEN 'other_day'
                WHEN amount <> coalesce(intent_value, 0) THEN 'price_drift'
                ELSE 'none' END AS cause
    FROM intents i JOIN completed p ON ext_id = event_id
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY tx_timestamp, tx_id) = 1
), items (item_type, item_id, user_id, report_date, cause, gap_amount) AS (
    SELECT 'intent', event_id, user_id, event_date,
           coalesce(cause, if(event_id IN (SELECT ext_id FROM payments WHERE status = 'failed'),
                              'failed', 'unsettled')),
           -coalesce(intent_value, 0)
    FROM intents LEFT JOIN pairs USING (event_id)
    UNION ALL
    SELECT 'payment', tx_id, user_id, report_date,
           coalesce(cause, CASE WHEN ext_id IS NULL THEN 'unattributed'
                                WHEN ext_id IN (SELECT event_id FROM intents) THEN 'repeat_charge'
                                ELSE 'broken_link' END),
           amount
    FROM completed LEFT JOIN pairs USING (tx_id)
)
SELECT * REPLACE (gap_amount::DOUBLE AS gap_amount),
       (sum(items.gap_amount) OVER (PARTITION BY user_id, report_date))::DOUBLE AS user_day_gap
FROM items
QUALIFY cause <> 'none'
