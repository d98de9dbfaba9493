SELECT * FROM landed_orders
UNION ALL
SELECT event_id, order_id, customer_id, customer_name, city, product, category, quantity, unit_price,
    total_amount, payment_method, status, wall_time
FROM $sized_messages ANTI JOIN landed_orders USING (event_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
