SELECT * EXCLUDE (load_id)
FROM client_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC) = 1
