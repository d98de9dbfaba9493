SELECT window_start::DATE AS check_date, detector, detector_version, count(*) AS checked_count,
    count(*) FILTER (status = 'insufficient_data') AS insufficient_count,
    count(*) FILTER (status = 'flagged') AS flagged_count,
    checked_count - insufficient_count AS assessed_count,
    count(delay) FILTER (status <> 'flagged') AS withdrawn_count,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(first_flagged_at) - epoch_us(window_start) - 60000000) / 1e6 AS delay FROM anomaly_checks)
GROUP BY check_date, detector, detector_version
