WITH counted_events AS (SELECT * FROM landed_orders),
parts AS (
    SELECT customer_id, order_count, completed_order_count, completed_revenue, failed_order_count,
        min(event_timestamp) OVER (PARTITION BY customer_id) AS first_order_at,
        max(event_timestamp) OVER (PARTITION BY customer_id) AS last_order_at
    FROM $event_contributions
)
SELECT * EXCLUDE (last_updated, first_order_at, last_order_at), first_order_at, last_order_at FROM $summed_metrics
