WITH targets AS (SELECT * FROM $minute_rows WHERE dimension <> 'all'), history AS (SELECT * FROM targets)
SELECT window_start, dimension, dimension_value, detector, status, unit, observed_value, baseline_value,
    threshold, baseline_windows, baseline_orders, current_orders
FROM $judged_targets
WHERE status <> 'insufficient_data'
