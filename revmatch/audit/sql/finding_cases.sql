-- One row for each case of each finding category, with its user, day and impact.
-- uses: payment_errors, intents
SELECT 'overcount' AS category, user_id, report_date, overcount AS impact
FROM payment_errors WHERE reconciliation_status = 'intent_but_failed'
UNION ALL
SELECT 'attribution_gap', user_id, report_date, undercount
FROM payment_errors WHERE reconciliation_status = 'unattributed_server_tx'
UNION ALL
SELECT 'undercount', user_id, report_date, undercount - overcount
FROM payment_errors WHERE reconciliation_status IN ('intent_but_failed', 'unattributed_server_tx')
UNION ALL
SELECT 'semantic_drift', user_id, report_date, sum(amount)
FROM payments p ANTI JOIN intents i ON i.user_id = p.user_id AND event_date = report_date
WHERE status = 'completed'
GROUP BY user_id, report_date
UNION ALL
SELECT 'causality_violation', user_id, report_date, 0
FROM payment_errors WHERE tx_timestamp < client_timestamp
