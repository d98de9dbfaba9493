WITH parts AS (SELECT * EXCLUDE (batch_id), dimension || ':' || dimension_value AS series FROM minute_deltas)
SELECT * FROM $summed_metrics
