-- uses: fct_user_journey
SELECT user_id, activity_date, COLUMNS('^had_'), server_revenue
FROM fct_user_journey
WHERE completed_txns > 0 AND purchase_intent_count = 0
ORDER BY server_revenue DESC, user_id, activity_date
LIMIT 10
