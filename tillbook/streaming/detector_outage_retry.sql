-- Eleven attempts, of which four fail, each with the checks that the passes up to it have left.
WITH attempts AS (
    SELECT pass_time, pass_time NOT BETWEEN '2026-03-15 11:56:30Z' AND '2026-03-15 11:58:00Z' AS succeeded
    FROM generate_series(TIMESTAMPTZ '2026-03-15 11:55:00Z', TIMESTAMPTZ '2026-03-15 12:00:00Z', INTERVAL 30 SECOND)
        times(pass_time)
), parts AS (
    SELECT pass_time AS series, d.* EXCLUDE (batch_id) FROM attempts JOIN minute_deltas d ON updated_at <= pass_time
    WHERE succeeded AND dimension = 'all' AND window_start >= '2026-03-14 10:00:00Z'
), history AS $summed_metrics,
targets AS (
    SELECT * FROM history
    WHERE window_start BETWEEN date_trunc('minute', series) - INTERVAL 24 HOUR AND series - INTERVAL 3 MINUTE
), verdicts AS (
    SELECT window_start, detector, status, series, NULL AS stored_flag FROM $judged_targets
    UNION ALL
    SELECT window_start, detector, status, TIMESTAMPTZ '-infinity', first_flagged_at FROM anomaly_checks
    WHERE detector_version = 'statistical-v1'
), checks AS (
    SELECT pass_time, window_start, detector, arg_max(status, series) AS status,
        coalesce(min(stored_flag), min(series) FILTER (status = 'flagged' AND isfinite(series))) AS first_flagged_at
    FROM attempts JOIN verdicts ON series <= pass_time
    GROUP BY pass_time, window_start, detector
), beats AS (
    SELECT *, max(pass_time) FILTER (succeeded) OVER (ORDER BY pass_time) AS last_successful_run FROM attempts
)
SELECT pass_time, succeeded, last_successful_run,
    last_successful_run < pass_time - INTERVAL 90 SECOND AS detector_stale,
    count(status) AS checked_count,
    count(*) FILTER (status = 'insufficient_data') AS insufficient_count,
    count(*) FILTER (status = 'flagged') AS flagged_count,
    count(*) FILTER (first_flagged_at = pass_time) AS newly_flagged_count,
    max(window_start) AS latest_minute
FROM beats LEFT JOIN checks USING (pass_time)
GROUP BY ALL
