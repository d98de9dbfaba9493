-- The messages that the ingest adds to the stored ledger before its first conflict.
WITH known_events AS (SELECT * FROM ledger_events)
SELECT * FROM $classified_messages WHERE kind = 'new' AND committed
