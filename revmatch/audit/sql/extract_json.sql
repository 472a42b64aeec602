-- json_valid lets trailing commas, NaN and Infinity pass, so those are looked for outside strings.
WITH turns AS (
    SELECT DISTINCT * FROM audit_replies
), candidates AS (
    SELECT run_id, turn, unnest([1, 2, 3]) AS preference,
           unnest([regexp_replace(reply, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                   regexp_extract(reply, '(?s)\[.*\]'),
                   regexp_extract(reply, '(?s)\{.*\}')]) AS json_text
    FROM turns
), found AS (
    SELECT *
    FROM candidates
    WHERE json_valid(json_text) AND NOT regexp_matches(
        regexp_replace(json_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    QUALIFY preference = min(preference) OVER (PARTITION BY run_id, turn)
)
SELECT run_id, turn, ifnull(['whole', 'brackets', 'braces'][preference], 'none') AS found_by,
       CASE WHEN json_text LIKE '[%' THEN 'array' WHEN json_text LIKE '{%' THEN 'object'
            WHEN json_text IS NOT NULL THEN 'scalar' END AS json_type,
       json_text
FROM turns LEFT JOIN found USING (run_id, turn)
