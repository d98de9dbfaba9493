WITH messages AS (
    SELECT *, len(failed_rules) = 0 AND event_id NOT IN (SELECT event_id FROM ledger_events) AS outstanding
    FROM $checked_messages
)
SELECT partition_id, count(*) AS message_count, min(log_offset) AS first_offset,
    max(log_offset) + 1 AS next_offset, count(*) FILTER (outstanding) AS outstanding_count,
    coalesce(min(log_offset) FILTER (outstanding), max(log_offset) + 1) AS resume_offset,
    min(received_at) FILTER (outstanding) AS oldest_outstanding_at
FROM messages
GROUP BY partition_id
