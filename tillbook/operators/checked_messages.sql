-- Decoded messages with a lower-case id and the rules that they fail.
SELECT * REPLACE (lower(event_id) AS event_id), list_filter([
    CASE WHEN regexp_full_match(event_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') IS NOT TRUE
        THEN 'event_id' END,
    CASE WHEN event_timestamp IS NULL THEN 'timestamp' END,
    CASE WHEN product IS NULL THEN 'product' END,
    CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN (status IN ('completed', 'pending', 'failed')) IS NOT TRUE THEN 'status' END,
    CASE WHEN (quantity > 0) IS NOT TRUE THEN 'quantity' END,
    CASE WHEN (unit_price >= 0) IS NOT TRUE THEN 'unit_price' END,
    CASE WHEN (total_amount = quantity * unit_price::DECIMAL(24, 2)) IS NOT TRUE THEN 'total_amount' END
], lambda rule: rule IS NOT NULL) AS failed_rules
FROM $decoded_messages
