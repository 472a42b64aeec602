WITH per_event AS (
    SELECT arg_max(event_name, load_id) AS current_name, count(*) AS copies,
           count(DISTINCT (event_timestamp, user_id, event_name, url, traffic_source, product_id,
                           intent_value)) AS versions
    FROM client_events
    GROUP BY event_id
)
SELECT current_name AS event_name, count(*) AS events, sum(copies)::BIGINT AS raw_rows,
       raw_rows - count(*) AS surplus_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (copies > 1 AND versions = 1) AS identical_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       surplus_rows / count(*) AS inflation_rate
FROM per_event
GROUP BY current_name
