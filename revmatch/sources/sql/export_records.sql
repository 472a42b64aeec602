-- Both feeds' records under common column names, with the reasons for rejecting each.
-- uses: export_elements
WITH fields AS (
    SELECT *,
           feed = 'client_events' AS is_event,
           if(is_event, 'event_id', 'tx_id') AS key_name,
           if(is_event, 'event_name', 'status') AS kind_name,
           element ->> key_name AS record_key,
           element ->> kind_name AS kind,
           element ->> 'user_id' AS user_id,
           regexp_extract(element ->> 'timestamp',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
               ['local', 'sign', 'hours', 'minutes']) AS time,
           json_extract(element, if(is_event, '$.properties.value', '$.amount')) AS sent
    FROM export_elements
), typed AS (
    SELECT *,
           try_cast(time.local AS TIMESTAMP) - to_minutes(if(time.sign = '-', -1, 1) * ifnull(
               try_cast(time.hours AS INT) * 60 + try_cast(time.minutes AS INT), 0))
               AS record_timestamp,
           CASE WHEN json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(sent ->> '$', '[+-]?\d+(\.\d+)?')
                THEN try_cast(sent ->> '$' AS DOUBLE) END AS money
    FROM fields
)
SELECT feed, file_id, record_no, load_id, record_key, record_timestamp, user_id, kind, money,
       element,
       CASE WHEN record_no = 0 THEN 'unreadable_file'
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            ELSE nullif(concat_ws(',',
                if(record_key IS NULL, key_name, NULL),
                if(record_timestamp IS NULL, 'timestamp', NULL),
                if(user_id IS NULL, 'user_id', NULL),
                if(kind IS NULL, kind_name, NULL),
                if(money IS NULL AND NOT is_event, 'amount', NULL),
                if(money IS NULL AND is_event AND json_type(sent) <> 'NULL', 'value', NULL)), '')
       END AS reasons
FROM typed
