"""Column expressions for time arithmetic, order validation, additive totals and spike detection.

The larger expressions are cached: Columns are immutable, each takes hundreds of JVM calls to
build, and a stream reuses the same ones in every micro-batch.
"""
