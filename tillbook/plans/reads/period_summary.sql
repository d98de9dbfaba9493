WITH parts AS (
    SELECT period_start, period_end, 'INR' AS currency,
        order_count, completed_order_count, completed_revenue, failed_order_count, updated_at
    FROM (SELECT TIMESTAMPTZ '2026-03-08 12:00:00Z' AS period_start, TIMESTAMPTZ '2026-03-15 11:55:00Z' AS period_end)
    LEFT JOIN minute_deltas ON dimension = 'all' AND window_start >= period_start AND window_start < period_end
)
SELECT * EXCLUDE (last_updated), last_updated FROM $summed_metrics
