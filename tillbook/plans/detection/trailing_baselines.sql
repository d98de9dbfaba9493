WITH targets AS $minute_rows, history AS (SELECT * FROM targets)
SELECT window_start, dimension, dimension_value, baseline_windows, baseline_orders, baseline_failures,
    total / (100 * greatest(baseline_windows, 1)) AS mean_revenue,
    sqrt(scatter) / (100 * greatest(baseline_windows, 1)) AS stddev_revenue,
    order_count AS current_orders,
    baseline_windows >= 5 AND baseline_orders >= 100 AND order_count >= 10 AS enough_data
FROM $summarised_baselines
