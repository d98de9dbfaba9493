"""Detect gaps in orders or commits. Empty minutes have no row, so other queries do not show them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.clock import ONE_MINUTE, floor_timestamp, shift_timestamp
from tillbook.operators.minutes import (
    CATEGORY,
    MINUTE_KEY,
    OVERALL,
    SERIES_KEY,
    filter_by_dimension,
)
from tillbook.operators.periods import aggregate_over_periods
from tillbook.operators.runs import find_gaps
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS


def find_order_gaps(deltas: DataFrame, min_minutes: int) -> DataFrame:
    """Find gaps in the overall and per-category series, with the shop-wide order count during each gap.

    ``shop_orders`` distinguishes an inactive category from a shop-wide gap.
    """
    active_minutes = (
        filter_by_dimension(deltas, OVERALL, CATEGORY).select(*MINUTE_KEY).distinct()
    )
    gaps = find_gaps(active_minutes, SERIES_KEY, min_minutes)
    gap_totals = aggregate_over_periods(
        gaps, filter_by_dimension(deltas, OVERALL), "gap_start", "gap_end"
    )
    return gap_totals.select(*gaps.columns, col("order_count").alias("shop_orders"))


def find_commit_stalls(deltas: DataFrame, min_minutes: int) -> DataFrame:
    """Find intervals in which orders were placed but nothing was committed.

    Stale metrics look the same whether the shop is idle or ingestion is lagging, but after a stall,
    orders arrive with event times inside the commit gap. The gap's last minute is excluded, because
    even healthy ingestion commits a minute's final orders during the next minute.
    """
    overall = filter_by_dimension(deltas, OVERALL)
    commits = overall.select(
        floor_timestamp("updated_at", ONE_MINUTE).alias("window_start")
    ).distinct()
    gaps = find_gaps(commits, [], min_minutes).withColumn(
        "overdue_until", shift_timestamp("gap_end", -ONE_MINUTE)
    )
    gap_totals = aggregate_over_periods(gaps, overall, "gap_start", "overdue_until")
    return gap_totals.filter(col("order_count") > 0).select(
        col("gap_start").alias("stall_start"),
        col("gap_end").alias("stall_end"),
        col("gap_minutes").alias("stall_minutes"),
        col("order_count").alias("delayed_orders"),
        col("completed_revenue").alias("delayed_revenue"),
    )


def traffic_gaps(
    spark: SparkSession, data_dir: str, *, min_minutes: int = 5
) -> DataFrame:
    """Return intervals with no recorded orders, overall and per category."""
    return find_order_gaps(read_table(spark, data_dir, MINUTE_DELTAS), min_minutes)


def ingest_stalls(
    spark: SparkSession, data_dir: str, *, min_minutes: int = 2
) -> DataFrame:
    """Return ingestion stalls, with the order count and revenue delayed by each."""
    return find_commit_stalls(read_table(spark, data_dir, MINUTE_DELTAS), min_minutes)
