SELECT order_id, count(*) OVER whole AS snapshot_count,
    count(*) FILTER (status = 'failed') OVER whole AS failed_snapshots,
    first_value(status) OVER (PARTITION BY order_id ORDER BY event_timestamp, event_id) AS first_status,
    event_id, status, total_amount, event_timestamp
FROM landed_orders
WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, event_id DESC) = 1
