WITH known_events AS (SELECT * FROM ledger_events)
SELECT message_id, coalesce(failed_rules[1], 'conflict') AS reason, partition_id, log_offset, received_at, payload
FROM $classified_messages
WHERE kind IN ('rejected', 'conflicting')
