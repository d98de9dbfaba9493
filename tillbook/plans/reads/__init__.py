"""Queries over the minute table and stored anomaly checks, for a metrics service or dashboard."""
