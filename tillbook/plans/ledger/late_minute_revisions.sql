WITH counted_events AS $ledger_new_events,
added AS $minute_contributions,
parts AS (SELECT * FROM added UNION ALL BY NAME SELECT * EXCLUDE (batch_id) FROM minute_deltas)
SELECT window_start, dimension, dimension_value,
    old.order_count AS old_order_count, old.completed_revenue AS old_revenue,
    revised.* EXCLUDE (window_start, dimension, dimension_value, last_updated)
FROM $summed_metrics revised
JOIN $minute_rows old USING (window_start, dimension, dimension_value)
SEMI JOIN added USING (window_start, dimension, dimension_value)
