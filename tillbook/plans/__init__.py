"""Batch jobs and queries, grouped by subject.

Functions that take ``(spark, data_dir)`` are predefined queries over the tables in ``data_dir``. If a query
runs a job that writes data, it uses a new workspace and leaves ``data_dir`` unchanged. The job itself
takes a store and is defined alongside the query.
"""
