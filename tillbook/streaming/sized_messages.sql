-- Decoded messages with the first column of the raw order table that cannot hold them, if any.
SELECT * REPLACE (lower(event_id) AS event_id), CASE
    WHEN regexp_full_match(event_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') IS NOT TRUE THEN 'event_id'
    WHEN length(order_id) > 30 THEN 'order_id'
    WHEN length(customer_id) > 30 THEN 'customer_id'
    WHEN length(customer_name) > 150 THEN 'customer_name'
    WHEN length(city) > 100 THEN 'city'
    WHEN length(product) > 150 THEN 'product'
    WHEN length(category) > 100 THEN 'category'
    WHEN length(payment_method) > 50 THEN 'payment_method'
    WHEN length(status) > 30 THEN 'status' END AS reason
FROM $decoded_messages
