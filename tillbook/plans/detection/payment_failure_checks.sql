WITH counted_events AS (
    SELECT * FROM landed_orders WHERE event_timestamp IS NOT NULL AND status IN ('completed', 'pending', 'failed')
), parts AS (
    SELECT date_trunc('minute', event_timestamp - if(event_timestamp < '2026-03-05', INTERVAL 330 MINUTE,
            INTERVAL 0 MINUTE))::TIMESTAMPTZ AS window_start,
        payment_method, coalesce('is ' || payment_method, 'missing') AS series,
        order_count, completed_order_count, completed_revenue, failed_order_count
    FROM $event_contributions
), targets AS $summed_metrics, history AS (SELECT * FROM targets)
SELECT window_start, payment_method, status, observed_value, baseline_value, threshold,
    baseline_windows, baseline_orders, current_orders
FROM $judged_targets
WHERE detector = 'failure_rate_spike' AND status <> 'insufficient_data'
