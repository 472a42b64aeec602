-- uses: intents
SELECT event_date AS activity_date, count(*) AS intents,
       ifnull(sum(intent_value), 0)::DOUBLE AS intent_total,
       intent_total / nullif(sum(sum(intent_value)) OVER (), 0) AS share
FROM intents
GROUP BY event_date
