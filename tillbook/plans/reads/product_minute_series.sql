SELECT * EXCLUDE (dimension, dimension_value, series, last_updated), last_updated
FROM $minute_rows
WHERE series = 'product:Tulvane Tea Flask'
    AND window_start >= '2026-02-12 12:00:00Z' AND window_start < '2026-03-15 12:00:00Z'
