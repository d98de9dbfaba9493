WITH known_events AS (SELECT * FROM ledger_events)
SELECT batch_start, count(*) AS message_count,
    count(*) FILTER (kind = 'rejected') AS rejected_count,
    count(*) FILTER (kind = 'new') AS new_count,
    count(*) FILTER (kind = 'duplicate') AS duplicate_count,
    count(*) FILTER (kind = 'conflicting') AS conflicting_count,
    committed
FROM $classified_messages
GROUP BY ALL
