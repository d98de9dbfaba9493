WITH beat AS (SELECT max(detector_version) AS version, max(last_successful_run) AS last_run FROM detector_status)
SELECT CASE WHEN last_run IS NULL THEN 'unavailable' WHEN last_run < '2026-03-15 11:58:30Z' THEN 'stale'
        ELSE 'running' END AS detector_state,
    version AS detector_version, last_run AS last_successful_run, count(status) AS checked_count,
    count(*) FILTER (status = 'insufficient_data') AS insufficient_count,
    count(*) FILTER (status = 'flagged') AS flagged_count,
    checked_count - insufficient_count AS assessed_count
FROM beat
LEFT JOIN anomaly_checks c ON c.detector_version = version
    AND window_start >= '2026-03-14 12:01:00Z' AND window_start < '2026-03-15 12:01:00Z'
GROUP BY version, last_run
