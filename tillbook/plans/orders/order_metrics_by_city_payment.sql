WITH counted_events AS $first_valid_messages,
parts AS (
    SELECT city, payment_method, order_count, completed_order_count, completed_revenue, failed_order_count
    FROM $event_contributions
)
SELECT * EXCLUDE (last_updated) FROM $summed_metrics
