-- Each run's events with their first send, last acknowledgement, first sighting and latency.
SELECT *, (epoch_us(observed_at) - epoch_us(sent_at)) / 1e6 AS latency
FROM (
    SELECT run_id, lower(event_id) AS event_id, min(sent_at) AS sent_at, max(acked_at) AS acked_at,
        max(total_amount) FILTER (status = 'completed') AS revenue
    FROM probe_sends GROUP BY ALL
)
LEFT JOIN (
    SELECT run_id, lower(event_id) AS event_id, min(observed_at) AS observed_at FROM probe_sightings GROUP BY ALL
) USING (run_id, event_id)
