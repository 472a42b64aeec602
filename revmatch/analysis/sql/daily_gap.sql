-- uses: intents, payments
WITH entries (report_date, declared, attributed, unattributed) AS (
    SELECT event_date, ifnull(intent_value, 0), 0, 0 FROM intents
    UNION ALL
    SELECT report_date, 0, if(reconciliation_status = 'confirmed_revenue', amount, 0),
           if(reconciliation_status = 'unattributed_server_tx', amount, 0)
    FROM payments
)
SELECT report_date, sum(declared)::DOUBLE AS client_intent_total,
       sum(attributed)::DOUBLE AS attributed_revenue,
       sum(unattributed)::DOUBLE AS unattributed_revenue,
       sum(declared - attributed)::DOUBLE AS gap
FROM entries
GROUP BY ALL
