-- What each of the enclosing query's counted_events adds to its three minute rows.
SELECT date_trunc('minute', event_timestamp) AS window_start,
    unnest(['all', 'category', 'product']) AS dimension,
    unnest(['', category, product]) AS dimension_value,
    order_count, completed_order_count, completed_revenue, failed_order_count
FROM $event_contributions
