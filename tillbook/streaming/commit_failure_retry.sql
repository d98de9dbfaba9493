WITH gained AS (
    SELECT stage, count(event_id) AS events, sum(if(status = 'completed', total_amount, 0)) AS revenue
    FROM (VALUES ('before'), ('after_failure'), ('after_retry')) stages(stage)
    LEFT JOIN $ingested_events ON stage = 'after_retry' OR received_at < '2026-03-21 00:00:00Z'
    GROUP BY stage
)
SELECT stage, events + (SELECT count(*) FROM ledger_events) AS ledger_rows,
    (revenue + (SELECT coalesce(sum(total_amount), 0) FROM ledger_events WHERE status = 'completed'))
        ::DECIMAL(24, 2) AS ledger_revenue,
    (events + (SELECT coalesce(sum(order_count), 0) FROM minute_deltas WHERE dimension = 'all'))
        ::BIGINT AS order_count,
    (revenue + (SELECT coalesce(sum(completed_revenue), 0) FROM minute_deltas WHERE dimension = 'all'))
        ::DECIMAL(24, 2) AS completed_revenue
FROM gained
