SELECT hours, bin_minutes, TIMESTAMPTZ '2026-03-15 12:01:00Z' AS view_end, view_end - to_hours(hours) AS view_start
FROM (VALUES (1, 1), (6, 5), (24, 15)) views(hours, bin_minutes)
