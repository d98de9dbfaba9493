WITH bins AS (
    SELECT *, view_start + to_minutes(bin_index * bin_minutes) AS bin_start
    FROM (SELECT *, unnest(range(hours * 60 // bin_minutes))::INTEGER AS bin_index FROM $dashboard_periods)
)
SELECT hours, bin_index, bin_start, coalesce(sum(completed_revenue), 0)::DECIMAL(24, 2) AS completed_revenue
FROM bins
LEFT JOIN (SELECT * FROM minute_deltas WHERE dimension = 'all')
    ON window_start >= bin_start AND window_start < bin_start + to_minutes(bin_minutes)
GROUP BY ALL
