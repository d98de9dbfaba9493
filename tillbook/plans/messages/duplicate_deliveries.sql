WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) AS nth
    FROM $valid_messages
)
SELECT event_id, count(*) AS delivery_count, count(DISTINCT payload) AS distinct_payloads,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    sum(if(nth > 1 AND status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS repeated_revenue
FROM deliveries
GROUP BY event_id
HAVING count(*) > 1
