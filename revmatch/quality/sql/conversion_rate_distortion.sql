WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC) = 1 AS kept
    FROM client_events
)
SELECT event_timestamp::DATE AS activity_date,
       count(*) FILTER (event_name = 'page_view') AS raw_page_views,
       count(*) FILTER (event_name = 'purchase_intent') AS raw_intents,
       count(*) FILTER (kept AND event_name = 'page_view') AS page_views,
       count(*) FILTER (kept AND event_name = 'purchase_intent') AS intents,
       raw_intents / nullif(raw_page_views, 0) AS raw_rate,
       intents / nullif(page_views, 0) AS true_rate
FROM marked
GROUP BY activity_date
