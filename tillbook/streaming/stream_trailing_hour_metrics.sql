WITH counted_events AS (SELECT *, unnest(range(0, 60, 5)) AS minutes_back FROM ledger_events),
parts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(minutes_back) AS window_start, category,
        order_count, completed_order_count, completed_revenue, failed_order_count
    FROM $event_contributions
)
SELECT * EXCLUDE (last_updated) FROM $summed_metrics
