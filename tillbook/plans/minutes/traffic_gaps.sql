WITH gaps AS (
    SELECT dimension, dimension_value,
        lag(window_start) OVER (PARTITION BY series ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
        window_start AS gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes
    FROM $minute_rows
    WHERE dimension <> 'product'
    QUALIFY gap_minutes >= 5
)
SELECT gaps.*, coalesce(sum(shop.order_count), 0)::BIGINT AS shop_orders
FROM gaps
LEFT JOIN (SELECT * FROM minute_deltas WHERE dimension = 'all') shop
    ON shop.window_start >= gap_start AND shop.window_start < gap_end
GROUP BY ALL
