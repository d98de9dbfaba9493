SELECT run_id, count(*) AS expected_count, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS expected_revenue,
    count(status) AS ledger_count,
    sum(if(status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS ledger_revenue,
    expected_count = ledger_count AND expected_revenue = ledger_revenue AS passed
FROM $sent_events LEFT JOIN ledger_events USING (event_id)
GROUP BY run_id
