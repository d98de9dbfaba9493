-- Every series' metrics over the last stored week, ranked by revenue within its dimension.
WITH parts AS (
    SELECT * EXCLUDE (batch_id, window_start) FROM minute_deltas
    WHERE window_start >= '2026-03-08 12:00:00Z' AND window_start < '2026-03-15 12:00:00Z'
)
SELECT dimension_value,
    row_number() OVER (PARTITION BY dimension ORDER BY completed_revenue DESC, dimension_value) AS revenue_rank,
    * EXCLUDE (dimension_value, last_updated), last_updated
FROM $summed_metrics
