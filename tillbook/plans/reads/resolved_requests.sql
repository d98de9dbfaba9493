WITH completed AS (
    SELECT * REPLACE (
        coalesce(dimension, 'all') AS dimension,
        regexp_replace(start_text, '([T ]\d\d:\d\d)([Z+-])', '\1:00\2') AS start_text,
        regexp_replace(end_text, '([T ]\d\d:\d\d)([Z+-])', '\1:00\2') AS end_text)
    FROM read_requests
), parsed AS (
    SELECT *, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:00(\.0+)?(Z|[+-]\d\d:\d\d)' AS form,
        CASE WHEN end_text IS NULL THEN date_trunc('minute', requested_at) + INTERVAL 1 MINUTE
            WHEN regexp_full_match(end_text, form) THEN try_cast(end_text AS TIMESTAMPTZ) END AS period_end,
        CASE WHEN start_text IS NULL THEN period_end - INTERVAL 24 HOUR
            WHEN regexp_full_match(start_text, form) THEN try_cast(start_text AS TIMESTAMPTZ) END AS period_start
    FROM completed
)
SELECT *, CASE
    WHEN period_start IS NULL OR period_end IS NULL THEN 'bad_time'
    WHEN period_start >= period_end OR period_end > period_start + INTERVAL 31 DAY THEN 'bad_range'
    WHEN dimension NOT IN ('all', 'category', 'product') THEN 'bad_dimension'
    WHEN dimension = 'all' AND dimension_value IS NOT NULL OR length(dimension_value) > 200 THEN 'bad_value'
    WHEN page_limit NOT BETWEEN 1 AND 500 OR page_offset NOT BETWEEN 0 AND 100000 THEN 'bad_page'
    END AS problem
FROM parsed
