WITH parts AS (
    SELECT request_id, order_count, completed_order_count, completed_revenue, failed_order_count, updated_at
    FROM (SELECT * FROM $resolved_requests WHERE problem IS NULL) r
    LEFT JOIN minute_deltas d ON d.dimension = r.dimension
        AND d.dimension_value = coalesce(r.dimension_value, d.dimension_value)
        AND window_start >= period_start AND window_start < period_end
)
SELECT * EXCLUDE (last_updated), last_updated FROM $summed_metrics
