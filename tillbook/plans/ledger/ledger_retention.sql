WITH fates AS (
    SELECT *, CASE WHEN event_timestamp >= '2026-03-12 12:00:00Z' THEN 'recent'
        WHEN event_id IN (SELECT event_id FROM $valid_messages) THEN 'protected'
        ELSE 'archived' END AS fate
    FROM ledger_events
)
SELECT event_timestamp::DATE AS event_date,
    count(*) FILTER (fate = 'recent') AS recent_count,
    count(*) FILTER (fate = 'protected') AS protected_count,
    count(*) FILTER (fate = 'archived') AS archived_count,
    sum(if(fate = 'archived' AND status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS archived_revenue
FROM fates
GROUP BY ALL
