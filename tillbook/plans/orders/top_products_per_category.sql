WITH products AS (
    SELECT event_timestamp::DATE AS event_date, category, product, count(*) AS order_count,
        sum(if(status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS completed_revenue
    FROM ledger_events
    GROUP BY ALL
)
SELECT event_date, category,
    row_number() OVER (PARTITION BY event_date, category ORDER BY completed_revenue DESC, product)::INTEGER
        AS revenue_rank,
    product, order_count, completed_revenue,
    completed_revenue::DOUBLE / nullif(sum(completed_revenue) OVER (PARTITION BY event_date, category), 0)::DOUBLE
        AS revenue_share
FROM products
QUALIFY revenue_rank <= 5
