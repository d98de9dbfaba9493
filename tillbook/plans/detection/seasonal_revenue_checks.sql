WITH parts AS (
    SELECT date_trunc('hour', window_start) AS hour_start, * EXCLUDE (batch_id, window_start)
    FROM minute_deltas WHERE dimension <> 'product'
), hourly AS (
    SELECT *, (completed_revenue * 100)::HUGEINT AS paise FROM $summed_metrics
), baselines AS (
    SELECT t.*, 3 AS multiplier, 0 AS baseline_failures, count(h.paise)::INTEGER AS baseline_windows,
        coalesce(sum(h.order_count), 0) AS baseline_orders, sum(h.paise)::DOUBLE AS total,
        (count(h.paise) * sum(h.paise * h.paise) - sum(h.paise) * sum(h.paise))::DOUBLE AS scatter
    FROM hourly t
    LEFT JOIN hourly h ON h.dimension = t.dimension AND h.dimension_value = t.dimension_value
        AND hour(h.hour_start) = hour(t.hour_start) AND t.hour_start::DATE - h.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT hour_start, dimension, dimension_value, completed_revenue, baseline_windows AS baseline_days,
    baseline_value, threshold, status
FROM $judged_baselines
WHERE detector = 'revenue_spike'
