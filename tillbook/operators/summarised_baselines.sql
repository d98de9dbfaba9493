-- Each of the enclosing query's targets with a summary of the history rows of the same series in the
-- hour before it. Revenue is in paise; scatter is its variance times the squared number of windows.
SELECT t.*,
    count(h.order_count)::INTEGER AS baseline_windows,
    coalesce(sum(h.order_count), 0)::BIGINT AS baseline_orders,
    coalesce(sum(h.failed_order_count), 0)::BIGINT AS baseline_failures,
    coalesce(sum(h.paise), 0)::DOUBLE AS total,
    coalesce(count(h.paise) * sum(h.paise * h.paise) - sum(h.paise) * sum(h.paise), 0)::DOUBLE AS scatter
FROM targets t
LEFT JOIN (SELECT *, (completed_revenue * 100)::HUGEINT AS paise FROM history) h
    ON h.series = t.series
    AND h.window_start >= t.window_start - INTERVAL 60 MINUTE AND h.window_start < t.window_start
GROUP BY ALL
