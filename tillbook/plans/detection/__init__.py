"""Spike detection: check minute aggregates, persist results, investigate flagged minutes and evaluate the rules."""
