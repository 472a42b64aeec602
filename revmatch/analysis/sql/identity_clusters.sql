-- uses: matched_payments
WITH RECURSIVE ties (user_id, other) AS (
    SELECT user_id, intent_user_id FROM matched_payments WHERE user_id <> intent_user_id
    UNION
    SELECT intent_user_id, user_id FROM matched_payments WHERE user_id <> intent_user_id
), reachable (user_id, other) AS (
    SELECT * FROM ties
    UNION
    SELECT r.user_id, t.other FROM reachable r JOIN ties t ON t.user_id = r.other
), members AS (
    SELECT user_id, min(other) AS cluster_id FROM reachable GROUP BY ALL
), spending AS (
    SELECT user_id, sum(amount) AS spent FROM payments WHERE status = 'completed' GROUP BY ALL
)
SELECT user_id, cluster_id, count(*) OVER whole AS cluster_size,
       ifnull(sum(spent) OVER whole, 0)::DOUBLE AS cluster_revenue
FROM members LEFT JOIN spending USING (user_id)
WINDOW whole AS (PARTITION BY cluster_id)
