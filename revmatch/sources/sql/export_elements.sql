-- Every array element of both feeds' files. An unreadable file gives one row numbered 0.
-- json_valid lets trailing commas, NaN and Infinity pass, so those are looked for outside strings.
WITH files AS (
    SELECT 'client_events' AS feed, * FROM client_event_files
    UNION ALL
    SELECT 'server_logs', * FROM server_log_files
), parsed AS (
    SELECT feed, file_id, load_id,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') AND NOT regexp_matches(
                    regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN json_extract(body, '$[*]') END AS elements
    FROM files
)
SELECT feed, file_id, load_id, generate_subscripts(elements, 1)::INT AS record_no,
       unnest(elements) AS element
FROM parsed
UNION ALL
SELECT feed, file_id, load_id, 0, NULL FROM parsed WHERE elements IS NULL
