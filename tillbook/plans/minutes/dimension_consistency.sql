WITH signed AS (
    SELECT * EXCLUDE (dimension), if(dimension = 'all', -1, 1) AS sign,
        unnest(if(dimension = 'all', ['category', 'product'], [dimension])) AS compared
    FROM minute_deltas
)
SELECT window_start, compared AS dimension,
    sum(sign * order_count)::BIGINT AS order_gap,
    sum(sign * completed_order_count)::BIGINT AS completed_gap,
    sum(sign * completed_revenue)::DECIMAL(24, 2) AS revenue_gap,
    sum(sign * failed_order_count)::BIGINT AS failed_gap
FROM signed
GROUP BY window_start, compared
HAVING order_gap <> 0 OR completed_gap <> 0 OR revenue_gap <> 0 OR failed_gap <> 0
