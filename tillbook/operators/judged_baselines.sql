-- Both spike rules applied to the enclosing query's baselines, at their multiplier.
WITH rated AS (
    SELECT *, (baseline_failures + 1) / (baseline_orders + 2) AS p,
        baseline_windows >= 5 AND baseline_orders >= 100 AND order_count >= 10 AS enough
    FROM baselines
), limits AS (
    SELECT *, 'failure_rate_spike' AS detector, 'fraction' AS unit, enough AS eligible,
        coalesce(failed_order_count / nullif(order_count, 0), 0) AS observed_value, p AS usual,
        least(1, p + greatest(0.15, multiplier * sqrt(p * (1 - p) / nullif(order_count, 0)))) AS bound
    FROM rated
    UNION ALL
    SELECT *, 'revenue_spike', 'INR', enough AND total > 0,
        completed_revenue::DOUBLE, total / (100 * baseline_windows),
        greatest(1.5 * total, total + multiplier * sqrt(scatter)) / (100 * baseline_windows)
    FROM rated
)
SELECT *, order_count AS current_orders,
    CASE WHEN NOT eligible THEN 'insufficient_data' WHEN observed_value > bound THEN 'flagged'
        ELSE 'normal' END AS status,
    CASE WHEN eligible THEN usual END AS baseline_value,
    CASE WHEN eligible THEN bound END AS threshold
FROM limits
