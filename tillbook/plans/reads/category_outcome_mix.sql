SELECT dimension_value AS category, * EXCLUDE (dimension, dimension_value, last_updated),
    greatest(0, order_count - completed_order_count - failed_order_count) AS pending_order_count,
    completed_order_count / nullif(order_count, 0) AS completed_share,
    pending_order_count / nullif(order_count, 0) AS pending_share
FROM $weekly_ranking
WHERE dimension = 'category'
