-- uses: payments, current_events
SELECT 'fct_reconciliation' AS model, 'reconciliation_status' AS column_name, tx_id AS row_key
FROM payments WHERE reconciliation_status IS NULL
UNION ALL
SELECT 'stg_client_events', 'url', event_id
FROM current_events WHERE url IS NULL AND event_name = 'page_view'
UNION ALL
SELECT 'stg_client_events', 'traffic_source', event_id
FROM current_events WHERE traffic_source IS NULL AND event_name = 'page_view'
UNION ALL
SELECT 'stg_client_events', 'product_id', event_id
FROM current_events WHERE product_id IS NULL AND event_name IN ('add_to_cart', 'purchase_intent')
UNION ALL
SELECT 'stg_client_events', 'intent_value', event_id
FROM current_events WHERE intent_value IS NULL AND event_name = 'purchase_intent'
