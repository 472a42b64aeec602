-- uses: current_events, payments
WITH marked AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER by_time > INTERVAL 30 MINUTE AS opens
    FROM current_events
    WINDOW by_time AS (PARTITION BY user_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM marked
), judged AS (
    SELECT *,
           bool_or(event_name = 'page_view')
               OVER (PARTITION BY user_id, visit ORDER BY event_timestamp) AS viewed,
           (SELECT sum(amount) FROM payments WHERE ext_id = event_id AND status = 'completed')
               AS paid
    FROM numbered
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_name = 'purchase_intent') AS intents,
       count(*) FILTER (event_name = 'purchase_intent' AND NOT viewed) AS intents_without_view,
       ifnull(sum(paid) FILTER (event_name = 'purchase_intent'), 0)::DOUBLE AS settled_revenue
FROM judged
GROUP BY user_id, visit
