WITH rejections AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS rejected_messages
    FROM $checked_messages WHERE failed_rules[1] <> 'event_id'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
)
SELECT r.event_id, r.failed_rules[1] AS reason, r.received_at AS first_rejected_at, rejected_messages,
    CASE WHEN l.event_id IS NOT NULL THEN 'known'
        WHEN v.message_id IS NULL THEN 'lost'
        WHEN (v.received_at, v.message_id) < (r.received_at, r.message_id) THEN 'known'
        ELSE 'corrected' END AS outcome,
    CASE WHEN outcome = 'corrected' THEN (epoch_us(v.received_at) - epoch_us(r.received_at)) / 1e6 END
        AS corrected_after_seconds
FROM rejections r
LEFT JOIN $first_valid_messages v ON v.event_id = r.event_id
LEFT JOIN ledger_events l ON l.event_id = r.event_id
