SELECT other.detector_version AS other_version, other.detector, other.status AS other_status,
    coalesce(latest.status, 'unchecked') AS current_status, count(*) AS check_count,
    min(other.window_start) AS first_minute, max(other.window_start) AS last_minute
FROM anomaly_checks other
JOIN detector_status beat ON other.detector_version <> beat.detector_version
LEFT JOIN anomaly_checks latest ON latest.detector_version = beat.detector_version
    AND latest.window_start = other.window_start AND latest.detector = other.detector
GROUP BY ALL
