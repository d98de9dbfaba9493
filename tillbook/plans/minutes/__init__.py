"""Minute table maintenance: backfill, compaction, reconciliation, repair and export."""
