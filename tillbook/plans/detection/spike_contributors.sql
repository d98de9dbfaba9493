WITH measured AS (
    SELECT c.window_start, detector, baseline_windows, dimension_value AS product,
        d.window_start = c.window_start AS at_spike,
        if(detector = 'revenue_spike', completed_revenue, failed_order_count) AS measure
    FROM (SELECT * FROM $spike_checks WHERE status = 'flagged') c
    JOIN minute_deltas d ON d.window_start BETWEEN c.window_start - INTERVAL 60 MINUTE AND c.window_start
    WHERE dimension = 'product'
), products AS (
    SELECT window_start, detector, baseline_windows, product,
        sum(measure) FILTER (at_spike) AS during, sum(if(at_spike, 0, measure)) AS earlier
    FROM measured
    GROUP BY ALL
)
SELECT window_start, detector,
    row_number() OVER (PARTITION BY window_start, detector
        ORDER BY during * baseline_windows - earlier DESC, product)::INTEGER AS contributor_rank,
    product, during::DOUBLE AS product_value, earlier::DOUBLE / baseline_windows AS usual_value
FROM products
WHERE during * baseline_windows > earlier
QUALIFY contributor_rank <= 5
