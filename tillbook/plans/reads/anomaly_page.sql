WITH in_scope AS (
    SELECT c.*, last_successful_run, count(*) OVER () AS checked_count,
        count(*) FILTER (status = 'insufficient_data') OVER () AS insufficient_count,
        count(*) FILTER (status = 'flagged') OVER () AS flagged_count
    FROM anomaly_checks c JOIN detector_status USING (detector_version)
    WHERE window_start >= '2026-03-14 12:01:00Z' AND window_start < '2026-03-15 12:01:00Z'
)
SELECT * EXCLUDE (last_successful_run, checked_count, insufficient_count, flagged_count),
    row_number() OVER (ORDER BY window_start DESC, detector) AS row_position, flagged_count > 20 AS has_more,
    last_successful_run, checked_count, insufficient_count, flagged_count
FROM in_scope
WHERE status = 'flagged'
QUALIFY row_position <= 20
