-- The confusion counts of both rules on the labelled scenarios, for multipliers 1 to 6.
WITH targets AS (SELECT *, scenario_id AS series FROM scenario_cases),
history AS (SELECT *, scenario_id AS series FROM scenario_history),
baselines AS (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS multiplier FROM $summarised_baselines),
checks AS (
    SELECT *, if(detector = 'revenue_spike', revenue_label, failure_label) AS truth, status = 'flagged' AS alarm
    FROM $judged_baselines
), settings AS (
    SELECT detector, unnest([1, 2, 3, 4, 5, 6]) AS multiplier
    FROM (VALUES ('failure_rate_spike'), ('revenue_spike')) detectors(detector)
)
SELECT detector, multiplier,
    count(*) FILTER (truth AND alarm) AS tp, count(*) FILTER (NOT truth AND alarm) AS fp,
    count(*) FILTER (truth AND NOT alarm) AS fn, count(*) FILTER (NOT truth AND NOT alarm) AS tn,
    count(truth) FILTER (status = 'insufficient_data') AS abstained,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM settings LEFT JOIN checks USING (detector, multiplier)
GROUP BY detector, multiplier
