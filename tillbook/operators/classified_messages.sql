-- Every message as rejected, new, duplicate or conflicting against the enclosing query's known_events,
-- and whether its ten-second batch comes before the first conflict.
WITH messages AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start,
        row(event_timestamp, product, category, status, total_amount) AS content
    FROM $checked_messages
), firsts AS (
    SELECT * FROM messages WHERE len(failed_rules) = 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
), classified AS (
    SELECT m.*, CASE
        WHEN len(m.failed_rules) > 0 THEN 'rejected'
        WHEN k.event_id IS NULL AND m.message_id = f.message_id THEN 'new'
        WHEN k.event_id IS NULL THEN if(m.content = f.content, 'duplicate', 'conflicting')
        WHEN m.content = row(k.event_timestamp, k.product, k.category, k.status, k.total_amount) THEN 'duplicate'
        ELSE 'conflicting' END AS kind
    FROM messages m
    LEFT JOIN firsts f ON f.event_id = m.event_id
    LEFT JOIN known_events k ON k.event_id = m.event_id
)
SELECT *, NOT bool_or(kind = 'conflicting') OVER (ORDER BY batch_start) AS committed FROM classified
