WITH parts AS (
    SELECT (window_start + INTERVAL 330 MINUTE)::DATE AS business_date, * EXCLUDE (batch_id, window_start)
    FROM minute_deltas
), dates AS $summed_metrics
SELECT today.* EXCLUDE (last_updated),
    (today.completed_revenue - yesterday.completed_revenue)::DECIMAL(24, 2) AS revenue_change
FROM dates today
LEFT JOIN dates yesterday ON yesterday.business_date = today.business_date - 1
    AND yesterday.dimension = today.dimension AND yesterday.dimension_value = today.dimension_value
