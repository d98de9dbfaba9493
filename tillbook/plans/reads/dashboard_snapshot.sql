WITH views AS $dashboard_periods,
parts AS (
    SELECT hours, order_count, completed_order_count, completed_revenue, failed_order_count, updated_at
    FROM views LEFT JOIN minute_deltas ON dimension = 'all' AND window_start >= view_start AND window_start < view_end
), products AS (
    SELECT hours, dimension_value, sum(completed_revenue) AS revenue
    FROM views JOIN minute_deltas ON dimension = 'product' AND window_start >= view_start AND window_start < view_end
    GROUP BY ALL
), checks AS (
    SELECT hours, status
    FROM views JOIN anomaly_checks ON window_start >= view_start AND window_start < view_end
    SEMI JOIN detector_status USING (detector_version)
)
SELECT * EXCLUDE (last_updated),
    greatest(0, order_count - completed_order_count - failed_order_count) AS pending_order_count,
    CASE WHEN last_updated IS NULL THEN 'none' WHEN last_updated < '2026-03-15 11:58:00Z' THEN 'stale'
        ELSE 'fresh' END AS freshness,
    (SELECT coalesce(list(dimension_value ORDER BY revenue DESC, dimension_value)[:5], [])
        FROM products WHERE hours = v.hours) AS top_products,
    (SELECT count(*) FROM checks WHERE hours = v.hours AND status = 'flagged') AS flagged_count,
    (SELECT count(*) FROM checks WHERE hours = v.hours AND status <> 'insufficient_data') AS assessed_count,
    NOT EXISTS (SELECT 1 FROM detector_status WHERE last_successful_run >= '2026-03-15 11:58:30Z') AS detector_stale
FROM $summed_metrics v
