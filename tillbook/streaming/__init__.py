"""Structured Streaming jobs.

Each job takes a source, a store and a checkpoint location. The checkpoint only tracks source offsets,
and Spark advances it after a batch is committed to the store. Deduplication state is kept in the store
itself, so writes stay idempotent if a batch is retried or the checkpoint is lost.
"""
