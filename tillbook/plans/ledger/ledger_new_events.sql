WITH versions AS (
    SELECT DISTINCT event_id, event_timestamp, product, category, status, total_amount FROM $valid_messages
)
SELECT * FROM versions ANTI JOIN ledger_events USING (event_id)
QUALIFY count(*) OVER (PARTITION BY event_id) = 1
