-- The four totals and both ratios of the enclosing query's parts, grouped by all their other columns.
-- If they have an updated_at, the latest is kept.
SELECT *,
    completed_revenue::DOUBLE / nullif(completed_order_count, 0) AS average_order_value,
    failed_order_count / nullif(order_count, 0) AS failed_order_rate
FROM (
    SELECT * EXCLUDE (order_count, completed_order_count, completed_revenue, failed_order_count, updated_at),
        max(updated_at) AS last_updated,
        coalesce(sum(order_count), 0)::BIGINT AS order_count,
        coalesce(sum(completed_order_count), 0)::BIGINT AS completed_order_count,
        coalesce(sum(completed_revenue), 0)::DECIMAL(24, 2) AS completed_revenue,
        coalesce(sum(failed_order_count), 0)::BIGINT AS failed_order_count
    FROM (SELECT * FROM parts UNION ALL BY NAME SELECT NULL::TIMESTAMPTZ AS updated_at WHERE false)
    GROUP BY ALL
)
