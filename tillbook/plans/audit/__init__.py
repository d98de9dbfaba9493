"""Ingestion audits for completeness, integrity and latency."""
