WITH parts AS (
    SELECT dimension, order_count, completed_order_count, completed_revenue, failed_order_count
    FROM $order_stream_ingest
), gained AS (SELECT count(*) FROM $ingested_events)
SELECT unnest([1, 2]) AS run_number, dimension, unnest([(SELECT * FROM gained), 0]) AS accepted_events,
    (SELECT count(*) FROM ledger_events) + (SELECT * FROM gained) AS ledger_rows,
    order_count, completed_order_count, completed_revenue, failed_order_count
FROM $summed_metrics
