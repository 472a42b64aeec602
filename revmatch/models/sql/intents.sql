-- uses: current_events
SELECT * FROM current_events WHERE event_name = 'purchase_intent'
