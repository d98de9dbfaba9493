WITH overall AS (SELECT * FROM minute_deltas WHERE dimension = 'all'),
silences AS (
    SELECT lag(committed_in) OVER (ORDER BY committed_in) + INTERVAL 1 MINUTE AS stall_start,
        committed_in AS stall_end, date_diff('minute', stall_start, stall_end) AS stall_minutes
    FROM (SELECT DISTINCT date_trunc('minute', updated_at) AS committed_in FROM overall)
    QUALIFY stall_minutes >= 2
)
SELECT silences.*, sum(order_count)::BIGINT AS delayed_orders,
    sum(completed_revenue)::DECIMAL(24, 2) AS delayed_revenue
FROM silences JOIN overall ON window_start >= stall_start AND window_start < stall_end - INTERVAL 1 MINUTE
GROUP BY ALL
HAVING delayed_orders > 0
