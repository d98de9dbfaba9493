WITH flagged AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY detector ORDER BY window_start)) AS run
    FROM $spike_checks
    WHERE status = 'flagged'
)
SELECT detector, min(window_start) AS incident_start, max(window_start) + INTERVAL 1 MINUTE AS incident_end,
    count(*) AS flagged_minutes, sum(current_orders)::BIGINT AS affected_orders,
    max(observed_value) AS peak_value,
    first(window_start ORDER BY observed_value DESC, window_start) AS peak_minute
FROM flagged
GROUP BY detector, run
