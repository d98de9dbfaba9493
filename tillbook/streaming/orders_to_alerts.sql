WITH known_events AS (SELECT * FROM ledger_events WHERE false),
counted_events AS (SELECT * FROM $classified_messages WHERE kind = 'new' AND committed),
parts AS (SELECT *, dimension AS series FROM $minute_contributions WHERE dimension = 'all'),
history AS $summed_metrics,
targets AS (SELECT * FROM history WHERE window_start BETWEEN '2026-03-26 12:00:00Z' AND '2026-03-27 11:57:00Z')
SELECT window_start, order_count, completed_order_count, completed_revenue, failed_order_count,
    max(status) FILTER (detector = 'failure_rate_spike') AS failure_status,
    max(status) FILTER (detector = 'revenue_spike') AS revenue_status
FROM $judged_targets
GROUP BY ALL
