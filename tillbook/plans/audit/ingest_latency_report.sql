SELECT run_id, count(*) AS sent_events, count(latency) AS seen_events, sent_events = seen_events AS complete,
    list(latency ORDER BY latency NULLS LAST)[ceil(0.5 * seen_events)::BIGINT] AS p50_seconds,
    list(latency ORDER BY latency NULLS LAST)[ceil(0.95 * seen_events)::BIGINT] AS p95_seconds,
    max(latency) AS max_seconds,
    (epoch_us(max(acked_at)) - epoch_us(min(sent_at))) / 1e6 AS publish_seconds,
    (epoch_us(max(observed_at)) - epoch_us(min(sent_at))) / 1e6 AS elapsed_seconds,
    CASE WHEN publish_seconds > 0 THEN sent_events / publish_seconds END AS publish_rate,
    CASE WHEN elapsed_seconds > 0 THEN seen_events / elapsed_seconds END AS completion_rate
FROM $sent_events
GROUP BY run_id
