"""Trained alternatives to the fixed spike rules, each evaluated on held-out data."""
