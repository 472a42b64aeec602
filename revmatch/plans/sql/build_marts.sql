-- uses: payments, current_events, fct_revenue_summary, dim_dates
WITH user_days AS (
    SELECT user_id, event_date FROM current_events UNION SELECT user_id, report_date FROM payments
), ledger AS (
    SELECT count(*) AS txns, ifnull(sum(amount), 0)::DOUBLE AS attempted,
           ifnull(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS settled
    FROM payments
)
SELECT 'fct_reconciliation' AS mart, txns AS row_count, attempted AS control_total FROM ledger
UNION ALL
SELECT 'fct_revenue_summary', (SELECT count(*) FROM fct_revenue_summary), attempted FROM ledger
UNION ALL
SELECT 'fct_user_journey', (SELECT count(*) FROM user_days), settled FROM ledger
UNION ALL
SELECT 'dim_users', (SELECT count(DISTINCT user_id) FROM user_days), settled FROM ledger
UNION ALL
SELECT 'dim_products', count(DISTINCT product_id),
       ifnull(sum(intent_value) FILTER (event_name = 'purchase_intent'), 0)::DOUBLE
FROM current_events WHERE product_id IS NOT NULL
UNION ALL
SELECT 'dim_dates', count(*), NULL FROM dim_dates
