SELECT run_id, event_id, sent_at, observed_at, latency AS latency_seconds,
    CASE WHEN observed_at IS NULL THEN 'lost' WHEN latency > 180 THEN 'timed_out' ELSE 'visible' END AS outcome
FROM $sent_events
