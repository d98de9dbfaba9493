SELECT * EXCLUDE (abstained) FROM $scenario_scores
