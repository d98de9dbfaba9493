SELECT event_id,
    (event_timestamp - to_minutes(if(event_timestamp < '2026-03-05', 330, 0)))::TIMESTAMPTZ AS event_timestamp,
    product, category, status, total_amount
FROM landed_orders ANTI JOIN ledger_events USING (event_id)
WHERE event_timestamp IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL
    AND status IN ('completed', 'pending', 'failed')
    AND quantity > 0 AND unit_price >= 0 AND total_amount = quantity * unit_price::DECIMAL(24, 2)
