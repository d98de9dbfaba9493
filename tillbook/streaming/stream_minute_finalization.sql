WITH timed AS (
    SELECT *, date_trunc('minute', event_timestamp) AS window_start,
        received_at > window_start + INTERVAL 3 MINUTE AS late
    FROM $first_valid_messages
)
SELECT window_start, count(*) FILTER (NOT late) AS order_count,
    count(*) FILTER (NOT late AND status = 'completed') AS completed_order_count,
    sum(if(NOT late AND status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS completed_revenue,
    count(*) FILTER (NOT late AND status = 'failed') AS failed_order_count,
    count(*) FILTER (late) AS late_order_count,
    sum(if(late AND status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS late_revenue
FROM timed
GROUP BY window_start
