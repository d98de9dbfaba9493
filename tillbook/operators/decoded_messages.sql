-- Every message with its typed fields, its event time as an instant and as a wall time.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM order_messages
), timed AS (
    SELECT *, regexp_extract(
        doc ->> 'timestamp',
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS written
    FROM objects
)
SELECT message_id, partition_id, log_offset, received_at, payload,
    doc ->> 'event_id' AS event_id,
    doc ->> 'order_id' AS order_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'customer_name' AS customer_name,
    doc ->> 'city' AS city,
    doc ->> 'product' AS product,
    doc ->> 'category' AS category,
    CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
    try_cast(doc ->> 'unit_price' AS DECIMAL(12, 2)) AS unit_price,
    try_cast(doc ->> 'total_amount' AS DECIMAL(12, 2)) AS total_amount,
    doc ->> 'payment_method' AS payment_method,
    doc ->> 'status' AS status,
    try_cast(trim(written.day || ' ' || written.clock) AS TIMESTAMP) AS wall_time,
    (wall_time - to_minutes(coalesce(
        try_cast(written.sign || written.hours AS INTEGER) * 60
        + try_cast(written.sign || written.minutes AS INTEGER), 0)))::TIMESTAMPTZ AS event_timestamp
FROM timed
