"""Rolling baselines and spike detection for per-minute time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, explode, inline, sequence

from tillbook.functions.clock import ONE_DAY, ONE_MINUTE, floor_div, to_interval_index
from tillbook.functions.spike_rules import (
    BASELINE_MINUTES,
    SIGMAS,
    baseline_summary,
    failure_verdict,
    revenue_verdict,
)

_BLOCK_MINUTES = ONE_DAY // ONE_MINUTE


def assign_overlapping_blocks(
    minutes_df: DataFrame, block_minutes: int, overlap_minutes: int
) -> DataFrame:
    """Assign rows to overlapping time blocks that can be processed independently.

    Adds ``minute`` (the minute index of ``window_start``) and ``block``. Rows within ``overlap_minutes``
    before a block are replicated into it as lookback context, with ``at_home`` set to false.
    """
    primary_block = floor_div(col("minute"), block_minutes)
    last_block = floor_div(col("minute") + overlap_minutes, block_minutes)
    return (
        minutes_df.withColumn("minute", to_interval_index("window_start", ONE_MINUTE))
        .withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn("at_home", col("block") == primary_block)
    )


def with_trailing_hour_columns(
    minutes_df: DataFrame,
    series_keys: Sequence[str],
    build_columns: Callable[[WindowSpec], list[Column]],
) -> DataFrame:
    """Add columns computed by ``build_columns`` over the series' preceding hour, excluding the current row.

    Each window partition holds one day of one series plus an hour of overlap: at most 1,500 rows,
    regardless of history length or event volume.
    """
    trailing_window = (
        Window.partitionBy(*series_keys, "block")
        .orderBy("minute")
        .rangeBetween(-BASELINE_MINUTES, -1)
    )
    blocks_df = assign_overlapping_blocks(minutes_df, _BLOCK_MINUTES, BASELINE_MINUTES)
    return (
        blocks_df.select("*", *build_columns(trailing_window))
        .filter("at_home")
        .drop("minute", "block", "at_home")
    )


def with_baseline(minutes_df: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Add baseline statistics for each minute's trailing hour. Missing minutes are not treated as zeros."""
    return with_trailing_hour_columns(minutes_df, series_keys, baseline_summary)


def apply_detectors(
    baseline_df: DataFrame,
    *passthrough_cols: Column | str,
    sigmas: float | str = SIGMAS
) -> DataFrame:
    """Run both detectors on each minute's totals and baseline statistics, emitting one row per detector."""
    return baseline_df.select(
        *passthrough_cols,
        inline(array(failure_verdict(sigmas), revenue_verdict(sigmas))),
        "baseline_windows",
        "baseline_orders",
        col("order_count").alias("current_orders"),
    )


def check_minutes(minutes_df: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Check each minute for spikes against the preceding hour of the same series."""
    return apply_detectors(
        with_baseline(minutes_df, series_keys), "window_start", *series_keys
    )
