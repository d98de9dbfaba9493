SELECT * FROM (
    SELECT run_id, event_id, event_id IN (SELECT event_id FROM ledger_events) AS in_ledger,
        event_id IN (SELECT event_id FROM landed_orders) AS in_raw, sent_at AS first_sent_at
    FROM $sent_events
)
WHERE NOT in_ledger OR NOT in_raw
