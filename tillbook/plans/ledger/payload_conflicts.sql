WITH pool AS (SELECT * FROM $valid_messages UNION ALL BY NAME SELECT * FROM ledger_events)
SELECT event_id,
    count(DISTINCT (event_timestamp, product, category, status, total_amount)) AS version_count,
    count(message_id) AS message_count,
    count(*) > count(message_id) AS in_ledger,
    list_where(
        ['event_timestamp', 'product', 'category', 'status', 'total_amount'],
        [count(DISTINCT event_timestamp) > 1, count(DISTINCT product) > 1, count(DISTINCT category) > 1,
            count(DISTINCT status) > 1, count(DISTINCT total_amount) > 1]) AS differing_fields
FROM pool
GROUP BY event_id
HAVING version_count > 1
