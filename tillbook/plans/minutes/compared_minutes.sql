WITH counted_events AS (SELECT * FROM ledger_events), parts AS $minute_contributions
SELECT window_start, dimension, dimension_value,
    CASE WHEN s.order_count IS NULL THEN 'missing'
        WHEN e.order_count IS NULL THEN 'unexpected'
        WHEN e.order_count <> s.order_count OR e.completed_order_count <> s.completed_order_count
            OR e.completed_revenue <> s.completed_revenue OR e.failed_order_count <> s.failed_order_count
            THEN 'different' END AS problem,
    e.order_count AS expected_orders, s.order_count AS stored_orders,
    e.completed_order_count AS expected_completed, s.completed_order_count AS stored_completed,
    e.completed_revenue AS expected_revenue, s.completed_revenue AS stored_revenue,
    e.failed_order_count AS expected_failed, s.failed_order_count AS stored_failed
FROM $summed_metrics e FULL JOIN $minute_rows s USING (window_start, dimension, dimension_value)
