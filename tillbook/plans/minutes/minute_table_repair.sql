SELECT window_start::DATE AS event_date, dimension,
    count(*) FILTER (problem = 'missing') AS inserted_rows,
    count(*) FILTER (problem = 'different') AS updated_rows,
    count(*) FILTER (problem = 'unexpected') AS deleted_rows,
    count(*) FILTER (problem IS NULL) AS kept_rows,
    sum(coalesce(expected_orders, 0) - coalesce(stored_orders, 0))::BIGINT AS order_change,
    sum(coalesce(expected_revenue, 0) - coalesce(stored_revenue, 0))::DECIMAL(24, 2) AS revenue_change
FROM $compared_minutes
GROUP BY ALL
