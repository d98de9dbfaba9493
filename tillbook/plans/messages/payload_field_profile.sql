WITH objects AS (
    SELECT received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM order_messages
)
SELECT received_at::DATE AS received_date, f.key AS field,
    CASE WHEN f.type = 'VARCHAR' THEN 'text' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(f.type) END AS kind,
    count(*) AS message_count, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    f.key IN ('event_id', 'order_id', 'customer_id', 'customer_name', 'city', 'product', 'category', 'quantity',
        'unit_price', 'total_amount', 'payment_method', 'status', 'timestamp') AS in_schema
FROM objects, json_each(doc) AS f
WHERE json_type(doc) = 'OBJECT'
GROUP BY ALL
