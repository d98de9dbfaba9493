SELECT * EXCLUDE (series, last_updated), last_updated AS updated_at FROM $minute_rows
