WITH parts AS (
    SELECT t.window_start AS series, d.* EXCLUDE (batch_id)
    FROM (SELECT DISTINCT window_start FROM minute_deltas WHERE dimension = 'all') t
    JOIN minute_deltas d ON d.window_start BETWEEN t.window_start - INTERVAL 60 MINUTE AND t.window_start
    WHERE d.dimension = 'all' AND d.updated_at <= t.window_start + INTERVAL 3 MINUTE
), history AS $summed_metrics,
targets AS (SELECT * FROM history WHERE window_start = series)
SELECT window_start, detector,
    coalesce(early.status, 'unchecked') AS first_status, late.status AS final_status,
    coalesce(early.current_orders, 0) AS first_orders, late.current_orders AS final_orders,
    early.observed_value AS first_observed, late.observed_value AS final_observed
FROM $spike_checks late LEFT JOIN $judged_targets early USING (window_start, detector)
WHERE first_status <> final_status
