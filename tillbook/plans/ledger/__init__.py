"""Batch jobs for the event ledger: backlog ingestion, backfill and retention."""
