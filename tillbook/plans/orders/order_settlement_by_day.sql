WITH counted AS (
    SELECT order_id, sum(total_amount) FILTER (status = 'completed') AS snapshot_revenue
    FROM landed_orders WHERE event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT event_timestamp::DATE AS order_date, count(*) AS orders,
    count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'completed' AND failed_snapshots > 0) AS recovered_orders,
    count(*) FILTER (status = 'failed') AS failed_orders,
    count(*) FILTER (status = 'pending') AS open_orders,
    coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(24, 2) AS settled_revenue,
    (coalesce(sum(snapshot_revenue), 0) - settled_revenue)::DECIMAL(24, 2) AS overstated_revenue
FROM $order_latest_status JOIN counted USING (order_id)
GROUP BY order_date
