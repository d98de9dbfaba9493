SELECT * EXCLUDE (multiplier) FROM $scenario_scores WHERE multiplier = 3
