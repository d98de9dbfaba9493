-- What each of the enclosing query's counted_events adds to the four totals.
SELECT *, 1 AS order_count,
    if(status = 'completed', 1, 0) AS completed_order_count,
    if(status = 'completed', total_amount, 0) AS completed_revenue,
    if(status = 'failed', 1, 0) AS failed_order_count
FROM counted_events
