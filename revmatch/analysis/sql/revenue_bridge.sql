-- uses: intents, matched_payments
WITH paid AS (
    SELECT *, event_id IS NOT NULL
              AND row_number() OVER (PARTITION BY event_id ORDER BY tx_timestamp, tx_id) = 1
              AS settles
    FROM matched_payments
    WHERE status = 'completed'
), entries (report_date, dashboard_revenue, unsettled, timing, price_drift, repeat_charges,
            broken_links, unattributed, ledger_revenue) AS (
    SELECT event_date, i.intent_value, if(settles, 0, i.intent_value),
           if(settles, -i.intent_value, 0), 0, 0, 0, 0, 0
    FROM intents i LEFT JOIN paid ON paid.event_id = i.event_id AND settles
    UNION ALL
    SELECT report_date, 0, 0, if(settles, intent_value, 0), if(settles, delta, 0),
           if(event_id IS NOT NULL AND NOT settles, amount, 0),
           if(event_id IS NULL AND ext_id IS NOT NULL, amount, 0),
           if(ext_id IS NULL, amount, 0), amount
    FROM paid
)
SELECT report_date, coalesce(sum(COLUMNS(* EXCLUDE report_date)), 0)::DOUBLE
FROM entries
GROUP BY report_date
