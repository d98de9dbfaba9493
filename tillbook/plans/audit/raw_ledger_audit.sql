SELECT event_id,
    CASE WHEN l.event_id IS NULL THEN 'raw_only'
        WHEN r.event_id IS NULL THEN 'ledger_only'
        WHEN r.product IS DISTINCT FROM l.product OR r.category IS DISTINCT FROM l.category
            OR r.status IS DISTINCT FROM l.status OR r.total_amount IS DISTINCT FROM l.total_amount THEN 'content'
        WHEN epoch_us(r.event_timestamp) IS DISTINCT FROM epoch_us(l.event_timestamp) THEN 'time' END AS finding,
    r.total_amount AS raw_amount, l.total_amount AS ledger_amount,
    (epoch_us(r.event_timestamp) - epoch_us(l.event_timestamp)) / 1e6 AS shift_seconds
FROM landed_orders r FULL JOIN ledger_events l USING (event_id)
WHERE finding IS NOT NULL
