-- uses: raw_keys
WITH spans AS (
    SELECT *, min(load_id) OVER same_key AS first_load, max(load_id) OVER same_key AS last_load
    FROM raw_keys
    WINDOW same_key AS (PARTITION BY feed, record_key)
)
SELECT feed, load_id, count(*) AS source_rows,
       count(DISTINCT record_key) AS distinct_keys,
       count(DISTINCT record_key) FILTER (load_id = first_load) AS new_keys,
       count(DISTINCT record_key) FILTER (load_id = last_load) AS loaded_rows,
       source_rows - loaded_rows AS duplicates_removed
FROM spans
GROUP BY feed, load_id
