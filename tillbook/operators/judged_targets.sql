-- Both spike rules applied to the enclosing query's targets, against its history.
WITH baselines AS (SELECT *, 3 AS multiplier FROM $summarised_baselines)
SELECT * FROM $judged_baselines
