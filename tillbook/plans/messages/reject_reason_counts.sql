WITH messages AS (
    SELECT received_at::DATE AS received_date, failed_rules,
        count(*) OVER (PARTITION BY received_at::DATE) AS day_messages
    FROM $checked_messages
)
SELECT received_date, rule_name, count(*) AS failed_messages,
    count(*) FILTER (len(failed_rules) = 1) AS sole_cause_messages,
    count(*) / max(day_messages) AS failed_share
FROM (SELECT *, unnest(failed_rules) AS rule_name FROM messages)
GROUP BY ALL
