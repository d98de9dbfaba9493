-- The ingest runs to its first conflict, the decided ids get their chosen versions, and it runs on without them.
WITH valid AS $valid_messages,
originals AS (
    SELECT * FROM ledger_events
    UNION ALL BY NAME
    SELECT * FROM $first_valid_messages ANTI JOIN ledger_events USING (event_id)
), choices AS (
    SELECT d.decision_id, d.decided_at, v.*
    FROM conflict_decisions d JOIN valid v ON v.message_id = d.message_id AND v.event_id = lower(d.event_id)
    UNION ALL BY NAME
    SELECT d.decision_id, d.decided_at, o.*
    FROM conflict_decisions d JOIN originals o ON d.message_id IS NULL AND o.event_id = lower(d.event_id)
), chosen AS (
    SELECT * FROM choices
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY decided_at DESC, decision_id DESC) = 1
), known_events AS (SELECT * FROM ledger_events),
undecided AS (
    SELECT * FROM $classified_messages ANTI JOIN chosen USING (event_id)
    QUALIFY NOT bool_or(kind = 'conflicting') OVER (ORDER BY batch_start)
), added AS (
    WITH counted_events AS (SELECT * FROM chosen UNION ALL BY NAME SELECT * FROM undecided WHERE kind = 'new')
    SELECT * FROM $minute_contributions
), removed AS (
    WITH counted_events AS (SELECT * FROM ledger_events SEMI JOIN chosen USING (event_id))
    SELECT window_start, dimension, dimension_value, -order_count AS order_count,
        -completed_order_count AS completed_order_count, -completed_revenue AS completed_revenue,
        -failed_order_count AS failed_order_count
    FROM $minute_contributions
), parts AS (
    SELECT * FROM added UNION ALL BY NAME SELECT * FROM removed
    UNION ALL BY NAME SELECT * EXCLUDE (batch_id) FROM minute_deltas
)
SELECT * EXCLUDE (last_updated, average_order_value, failed_order_rate) FROM $summed_metrics
WHERE order_count <> 0 OR completed_order_count <> 0 OR completed_revenue <> 0 OR failed_order_count <> 0
