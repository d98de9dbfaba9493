SELECT window_start, dimension, dimension_value,
    row_number() OVER (ORDER BY window_start DESC, dimension_value) AS row_position,
    * EXCLUDE (window_start, dimension, dimension_value, series, last_updated),
    last_updated, count(*) OVER () > 200 AS has_more
FROM $minute_rows
WHERE dimension = 'product' AND window_start >= '2026-03-14 12:01:00Z' AND window_start < '2026-03-15 12:01:00Z'
QUALIFY row_position BETWEEN 101 AND 200
