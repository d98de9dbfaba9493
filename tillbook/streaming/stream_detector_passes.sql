WITH passes AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2026-03-05 11:50:00Z', TIMESTAMPTZ '2026-03-15 23:50:00Z', INTERVAL 12 HOUR)) AS series
), parts AS (
    SELECT * EXCLUDE (batch_id) FROM passes JOIN minute_deltas ON updated_at <= series WHERE dimension = 'all'
), history AS $summed_metrics,
targets AS (
    SELECT * FROM history WHERE window_start BETWEEN series - INTERVAL 24 HOUR AND series - INTERVAL 3 MINUTE
)
SELECT window_start, detector, status, unit, observed_value, baseline_value, threshold,
    baseline_windows, baseline_orders, current_orders,
    min(series) FILTER (status = 'flagged') OVER same_check AS first_flagged_at, series AS evaluated_at
FROM $judged_targets
WINDOW same_check AS (PARTITION BY window_start, detector)
QUALIFY series = max(series) OVER same_check
