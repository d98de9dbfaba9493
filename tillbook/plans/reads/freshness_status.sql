SELECT dimension, dimension_value,
    max(updated_at) FILTER (window_start >= '2026-03-14 12:01:00Z' AND window_start < '2026-03-15 12:01:00Z')
        AS last_updated,
    (epoch_us(TIMESTAMPTZ '2026-03-15 12:00:00Z') - epoch_us(last_updated)) / 1e6 AS age_seconds,
    CASE WHEN age_seconds IS NULL THEN 'none' WHEN age_seconds > 120 THEN 'stale' ELSE 'fresh' END AS freshness
FROM minute_deltas
GROUP BY dimension, dimension_value
