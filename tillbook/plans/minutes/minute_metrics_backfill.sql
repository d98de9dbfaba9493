WITH counted_events AS $first_valid_messages, parts AS $minute_contributions
SELECT * EXCLUDE (last_updated) FROM $summed_metrics
