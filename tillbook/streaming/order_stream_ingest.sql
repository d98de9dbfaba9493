WITH counted_events AS $ingested_events,
parts AS (SELECT * FROM $minute_contributions UNION ALL BY NAME SELECT * EXCLUDE (batch_id) FROM minute_deltas)
SELECT * EXCLUDE (last_updated) FROM $summed_metrics
