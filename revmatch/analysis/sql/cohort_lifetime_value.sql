-- uses: current_events, payments
WITH activity (user_id, activity_week, settled, ghost, declared) AS (
    SELECT user_id, date_trunc('week', event_date)::DATE, NULL, NULL,
           if(event_name = 'purchase_intent', intent_value, NULL)
    FROM current_events
    UNION ALL
    SELECT user_id, date_trunc('week', report_date)::DATE, if(status = 'completed', amount, NULL),
           if(status = 'completed' AND ext_id IS NULL, amount, NULL), NULL
    FROM payments
), members AS (
    SELECT user_id, min(activity_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(activity_week)) AS cohort_users
    FROM activity
    GROUP BY user_id
), weekly AS (
    SELECT cohort_week, activity_week, cohort_users, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (settled IS NOT NULL) AS paying_users,
           coalesce(sum(settled), 0) AS settled, coalesce(sum(ghost), 0) AS ghost,
           coalesce(sum(declared), 0) AS declared
    FROM activity JOIN members USING (user_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (settled, ghost, declared), settled::DOUBLE AS settled_revenue,
       ghost::DOUBLE AS ghost_revenue, declared::DOUBLE AS declared_revenue,
       (sum(settled) OVER so_far)::DOUBLE / cohort_users AS ledger_ltv,
       (sum(declared) OVER so_far)::DOUBLE / cohort_users AS client_ltv
FROM weekly
WINDOW so_far AS (PARTITION BY cohort_week ORDER BY activity_week)
