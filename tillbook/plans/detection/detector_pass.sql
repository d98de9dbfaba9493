-- The verdict table after a pass at 2026-03-15 12:00 UTC.
WITH computed AS (
    SELECT *, 'statistical-v1' AS detector_version, TIMESTAMPTZ '2026-03-15 12:00:00Z' AS evaluated_at, CASE
        WHEN baseline_windows < 5 THEN 'Not judged: fewer than 5 minutes of the hour before had orders.'
        WHEN baseline_orders < 100 THEN 'Not judged: the hour before had fewer than 100 orders.'
        WHEN current_orders < 10 THEN 'Not judged: this minute had fewer than 10 orders.'
        WHEN status = 'insufficient_data' THEN 'Not judged: the hour before had no revenue.'
        WHEN detector = 'failure_rate_spike'
            THEN 'The limit lies 3 standard errors, and at least 0.15, above the failure rate of the hour before.'
        ELSE 'The limit lies 3 standard deviations above the mean revenue of the hour before, '
            || 'and at least at 1.5 times that mean.'
        END AS explanation
    FROM $spike_checks
    WHERE window_start BETWEEN '2026-03-14 12:00:00Z' AND '2026-03-15 11:57:00Z'
)
SELECT * FROM anomaly_checks ANTI JOIN computed USING (window_start, detector, detector_version)
UNION ALL BY NAME
SELECT c.*, coalesce(s.first_flagged_at, CASE WHEN c.status = 'flagged' THEN c.evaluated_at END) AS first_flagged_at
FROM computed c LEFT JOIN anomaly_checks s USING (window_start, detector, detector_version)
