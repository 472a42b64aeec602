-- uses: fct_reconciliation, fct_revenue_summary, fct_user_journey, dim_users, dim_products
-- uses: dim_dates, check_ext_ids_resolve, check_amount_drift, check_causality
WITH targets (model, column_name, is_key, accepted) AS (VALUES
    ('stg_client_events', 'event_id', true, NULL),
    ('stg_client_events', 'event_timestamp', false, NULL),
    ('stg_client_events', 'user_id', false, NULL),
    ('stg_client_events', 'event_name', false, ['page_view', 'add_to_cart', 'purchase_intent']),
    ('stg_server_logs', 'tx_id', true, NULL),
    ('stg_server_logs', 'tx_timestamp', false, NULL),
    ('stg_server_logs', 'user_id', false, NULL),
    ('stg_server_logs', 'status', false, ['completed', 'failed']),
    ('stg_server_logs', 'amount', false, NULL),
    ('dim_event_types', 'event_name', true, ['page_view', 'add_to_cart', 'purchase_intent']),
    ('dim_event_types', 'funnel_order', false, NULL),
    ('dim_traffic_sources', 'traffic_source', true, NULL),
    ('dim_traffic_sources', 'channel_type', false, NULL),
    ('dim_users', 'user_id', true, NULL),
    ('dim_products', 'product_id', true, NULL),
    ('dim_dates', 'date_day', true, NULL),
    ('fct_user_journey', 'user_id', false, NULL),
    ('fct_user_journey', 'activity_date', false, NULL),
    ('fct_revenue_summary', 'report_date', false, NULL),
    ('fct_revenue_summary', 'reconciliation_status', false, NULL),
    ('fct_reconciliation', 'tx_id', true, NULL),
    ('fct_reconciliation', 'reconciliation_status', false,
        ['confirmed_revenue', 'intent_but_failed', 'unattributed_server_tx', 'failed_unattributed'])
), all_rows (model, content) AS (
    SELECT 'stg_client_events', to_json(t) FROM stg_client_events t
    UNION ALL SELECT 'stg_server_logs', to_json(t) FROM stg_server_logs t
    UNION ALL SELECT 'dim_event_types', to_json(t) FROM dim_event_types t
    UNION ALL SELECT 'dim_traffic_sources', to_json(t) FROM dim_traffic_sources t
    UNION ALL SELECT 'dim_users', to_json(t) FROM dim_users t
    UNION ALL SELECT 'dim_products', to_json(t) FROM dim_products t
    UNION ALL SELECT 'dim_dates', to_json(t) FROM dim_dates t
    UNION ALL SELECT 'fct_user_journey', to_json(t) FROM fct_user_journey t
    UNION ALL SELECT 'fct_revenue_summary', to_json(t) FROM fct_revenue_summary t
    UNION ALL SELECT 'fct_reconciliation', to_json(t) FROM fct_reconciliation t
), value_counts AS (
    SELECT targets.*, content ->> column_name AS value, count(content) AS n
    FROM targets LEFT JOIN all_rows USING (model)
    GROUP BY ALL
), results (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', column_name, sum(if(value IS NULL, n, 0))::BIGINT
    FROM value_counts GROUP BY ALL
    UNION ALL
    SELECT model, 'unique', column_name, count(value) FILTER (n > 1)
    FROM value_counts WHERE is_key GROUP BY ALL
    UNION ALL
    SELECT model, 'accepted_values', column_name, count(value) FILTER (value NOT IN accepted)
    FROM value_counts WHERE accepted IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'fct_reconciliation', 'check_ext_ids_resolve', '', count(*) FROM check_ext_ids_resolve
    UNION ALL
    SELECT 'fct_reconciliation', 'check_amount_drift', '', count(*) FROM check_amount_drift
    UNION ALL
    SELECT 'fct_reconciliation', 'check_causality', '', count(*) FROM check_causality
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM results
