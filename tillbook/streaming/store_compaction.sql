-- Each row of the three tables, with the time of the message that brought it; null for the starting rows.
WITH ingested AS $ingested_events,
landed AS (
    SELECT * FROM $sized_messages ANTI JOIN landed_orders USING (event_id)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
), orders AS (
    SELECT 'ledger' AS table_name, event_timestamp::DATE AS event_date, status, total_amount, NULL AS received_at
    FROM ledger_events
    UNION ALL SELECT 'raw', event_timestamp::DATE, status, total_amount, NULL FROM landed_orders
    UNION ALL SELECT 'raw', wall_time::DATE, status, total_amount, received_at FROM landed
    UNION ALL SELECT unnest(['ledger', 'minutes']), event_timestamp::DATE, status, total_amount, received_at
    FROM ingested
), stored AS (
    SELECT table_name, event_date, 1 AS orders, if(status = 'completed', total_amount, 0) AS revenue, received_at
    FROM orders
    UNION ALL
    SELECT 'minutes', window_start::DATE, order_count, completed_revenue, NULL
    FROM minute_deltas WHERE dimension = 'all'
)
SELECT stage, table_name, event_date, sum(orders)::BIGINT AS order_count,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS completed_revenue
FROM (VALUES ('before'), ('compacted'), ('resumed')) stages(stage)
JOIN stored ON stage = 'resumed' OR received_at IS NULL OR received_at < '2026-03-21 00:00:00Z'
GROUP BY ALL
