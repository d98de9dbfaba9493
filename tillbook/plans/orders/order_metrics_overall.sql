WITH counted_events AS (SELECT * FROM ledger_events)
SELECT count(*) AS order_count, sum(completed_order_count)::BIGINT AS completed_order_count,
    sum(completed_revenue)::DECIMAL(24, 2) AS completed_revenue,
    sum(failed_order_count)::BIGINT AS failed_order_count,
    sum(completed_revenue)::DOUBLE / nullif(sum(completed_order_count), 0) AS average_order_value,
    sum(failed_order_count) / nullif(count(*), 0) AS failed_order_rate
FROM $event_contributions
