"""Gaps and islands: find runs of consecutive minutes, and the gaps between them, in histories of any length.

Both operators partition by day. Only boundary rows, at most two per day, are compared across the
whole series in a second window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, when

from tillbook.functions.clock import (
    ONE_DAY,
    ONE_MINUTE,
    floor_div,
    from_interval_index,
    to_interval_index,
)

_MINUTES_PER_DAY = ONE_DAY // ONE_MINUTE


def _partition_by_day(
    minutes_df: DataFrame, series_keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    indexed_df = minutes_df.withColumn(
        "minute", to_interval_index("window_start", ONE_MINUTE)
    )
    dated_df = indexed_df.withColumn("day", floor_div(col("minute"), _MINUTES_PER_DAY))
    return dated_df, Window.partitionBy(*series_keys, "day").orderBy("minute")


def _cross_day_window(
    series_keys: Sequence[str], is_boundary: Column, order_by: str
) -> WindowSpec:
    """Build a window that puts a series' boundary rows in one partition and partitions its other rows by day."""
    return Window.partitionBy(*series_keys, when(~is_boundary, col("day"))).orderBy(
        order_by
    )


def find_consecutive_runs(
    minutes_df: DataFrame, series_keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return ``run_start``, ``run_end`` (exclusive) and ``agg_exprs`` for each maximal run of consecutive minutes.

    ``agg_exprs`` must support re-aggregation of their own results, such as
    ``sum("n").alias("n")``. Each series must have at most one row per minute.
    """
    dated_df, day_window = _partition_by_day(minutes_df, series_keys)
    daily_runs = (
        dated_df.withColumn("piece", col("minute") - row_number().over(day_window))
        .groupBy(*series_keys, "day", "piece")
        .agg(
            F.min("minute").alias("first"),
            (F.max("minute") + 1).alias("stop"),
            *agg_exprs,
        )
    )
    is_boundary = (col("first") % _MINUTES_PER_DAY == 0) | (
        col("stop") % _MINUTES_PER_DAY == 0
    )
    merge_window = _cross_day_window(series_keys, is_boundary, "first")
    is_run_start = ~lag("stop").over(merge_window).eqNullSafe(col("first"))
    return (
        daily_runs.withColumn("opening", when(is_run_start, col("first")))
        .withColumn(
            "run_start",
            from_interval_index(F.max("opening").over(merge_window), ONE_MINUTE),
        )
        .groupBy(*series_keys, "run_start")
        .agg(
            from_interval_index(F.max("stop"), ONE_MINUTE).alias("run_end"), *agg_exprs
        )
    )


def find_gaps(
    minutes_df: DataFrame, series_keys: Sequence[str], min_minutes: int
) -> DataFrame:
    """Return one row per gap of at least ``min_minutes`` missing minutes between two rows of a series."""
    dated_df, day_window = _partition_by_day(minutes_df, series_keys)
    neighbours_df = dated_df.withColumns(
        {
            "previous": lag("minute").over(day_window),
            "next": lead("minute").over(day_window),
        }
    )
    is_boundary = col("previous").isNull() | col("next").isNull()
    gap_minutes = col("minute") - col("previous") - 1
    previous_boundary_minute = lag("minute").over(
        _cross_day_window(series_keys, is_boundary, "minute")
    )
    return (
        neighbours_df.filter(is_boundary | (gap_minutes >= min_minutes))
        .withColumn("previous", coalesce("previous", previous_boundary_minute))
        .filter(gap_minutes >= min_minutes)
        .select(
            *series_keys,
            from_interval_index(col("previous") + 1, ONE_MINUTE).alias("gap_start"),
            col("window_start").alias("gap_end"),
            gap_minutes.alias("gap_minutes"),
        )
    )
