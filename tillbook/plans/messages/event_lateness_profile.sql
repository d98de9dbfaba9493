WITH profile AS (
    SELECT event_timestamp::DATE AS event_date,
        CASE WHEN received_at < event_timestamp THEN 'early'
            WHEN received_at <= date_trunc('minute', event_timestamp) + INTERVAL 3 MINUTE THEN 'on_time'
            WHEN received_at <= date_trunc('minute', event_timestamp) + INTERVAL 24 HOUR THEN 'revisable'
            ELSE 'beyond_horizon' END AS lateness,
        count(*) AS event_count,
        sum(if(status = 'completed', total_amount, 0))::DECIMAL(24, 2) AS completed_revenue,
        max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS max_delay_seconds
    FROM $first_valid_messages
    GROUP BY ALL
)
SELECT *, event_count / sum(event_count) OVER (PARTITION BY event_date) AS day_share FROM profile
