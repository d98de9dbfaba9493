SELECT request_id, problem,
    CASE WHEN problem IS NULL THEN period_start END AS period_start,
    CASE WHEN problem IS NULL THEN period_end END AS period_end
FROM $resolved_requests
