"""Baselines that exclude flagged minutes, so a long incident cannot inflate its own baseline.

Each verdict depends on the verdicts of the preceding hour, a recurrence that window functions cannot
express. To avoid processing a whole series in one task, it is split into multi-day blocks that are
scanned in parallel. Each block first estimates the preceding hour's flags by scanning a warm-up period.
Blocks whose estimates differ from the previous block's results are rescanned using those results,
until convergence. Each iteration finalises at least the earliest inconsistent block of each series, so
the result is exact regardless of the length of the dependency chains.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add, sub

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, when

from tillbook.functions import spike_rules
from tillbook.functions.clock import ONE_DAY, ONE_MINUTE, from_interval_index
from tillbook.operators.joins import repartition_across_cores
from tillbook.operators.minutes import (
    CATEGORY,
    MINUTE_KEY,
    OVERALL,
    SERIES_KEY,
    get_current_minutes,
    filter_by_dimension,
)
from tillbook.operators.spikes import assign_overlapping_blocks
from tillbook.sources.datasets import read_table
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.tables import MINUTE_DELTAS, Table

# Including warm-up, a block has at most 6,480 minute rows, regardless of order volume.
BLOCK_MINUTES = 4 * ONE_DAY // ONE_MINUTE
WARM_UP_MINUTES = ONE_DAY // ONE_MINUTE // 2

_BLOCK_KEY = [*SERIES_KEY, "detector", "block"]
_CHECK_KEY = [*SERIES_KEY, "detector", "minute"]
_INPUT_COLUMNS = [
    *_BLOCK_KEY,
    "minute",
    "at_home",
    "order_count",
    "failed_order_count",
    "completed_revenue",
]
_SCAN_COLUMNS = [
    "minute",
    "order_count",
    "failed_order_count",
    "paise",
    "settled",
    "detector",
    "opens_block",
]
_SCAN_RESULT_TYPES = {
    "flagged": "boolean",
    "baseline_windows": "bigint",
    "baseline_orders": "bigint",
    "baseline_failures": "bigint",
    "baseline_paise": "double",
    "baseline_variance": "double",
}


def _make_block_scanner() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the scan function for sorted blocks. It is self-contained, so executors do not need this package.

    Minutes and baselines are both tuples of five exact sums: minutes, orders, failures, paise and squared paise.
    """
    lookback = spike_rules.BASELINE_MINUTES
    paise_per_rupee = spike_rules.PAISE_PER_RUPEE
    min_windows = spike_rules.MIN_BASELINE_WINDOWS
    min_orders = spike_rules.MIN_BASELINE_ORDERS
    min_current_orders = spike_rules.MIN_CURRENT_ORDERS
    sigmas = spike_rules.SIGMAS
    margin = spike_rules.FAILURE_MARGIN
    factor = spike_rules.REVENUE_FACTOR
    failure_detector = spike_rules.FAILURE_DETECTOR

    def exceeds_threshold(detector: str, minute_totals: tuple, baseline: tuple) -> bool:
        _, order_count, failed_count, revenue, _ = minute_totals
        windows, orders, failures, paise, sum_squares = baseline
        if (
            windows < min_windows
            or orders < min_orders
            or order_count < min_current_orders
        ):
            return False
        if detector == failure_detector:
            base_rate = (failures + 1) / (orders + 2)
            return failed_count / order_count > base_rate + max(
                margin, math.sqrt(base_rate * (1 - base_rate) / order_count) * sigmas
            )
        scaled_threshold = max(
            paise * factor,
            paise + math.sqrt(windows * sum_squares - paise * paise) * sigmas,
        )
        return paise > 0 and revenue / paise_per_rupee > scaled_threshold / (
            windows * paise_per_rupee
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_baseline = (0, 0, 0, 0, 0)
        sliding_window, baseline = deque(), empty_baseline
        for batch in batches:
            rows = zip(*batch.select(_SCAN_COLUMNS).to_pydict().values())
            results = []
            for (
                minute,
                order_count,
                failed_count,
                revenue,
                flag_override,
                detector,
                is_block_start,
            ) in rows:
                if is_block_start:
                    sliding_window, baseline = deque(), empty_baseline
                while sliding_window and sliding_window[0][0] < minute - lookback:
                    baseline = tuple(map(sub, baseline, sliding_window.popleft()[1]))
                minute_totals = (
                    1,
                    order_count,
                    failed_count,
                    int(revenue),
                    int(revenue) ** 2,
                )
                flagged = (
                    exceeds_threshold(detector, minute_totals, baseline)
                    if flag_override is None
                    else flag_override
                )
                windows, orders, failures, paise, sum_squares = baseline
                variance = (windows * sum_squares - paise * paise) / max(
                    windows, 1
                ) ** 2
                results.append(
                    (flagged, windows, orders, failures, float(paise), variance)
                )
                if not flagged:
                    sliding_window.append((minute, minute_totals))
                    baseline = tuple(map(add, baseline, minute_totals))
            yield pa.record_batch(
                [*batch.columns, *map(pa.array, zip(*results))],
                [*batch.column_names, *_SCAN_RESULT_TYPES],
            )

    return scan_batches


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each row's incident-free baseline and ``flagged``. A non-null ``settled`` overrides the flag.

    Spark sorts the blocks and streams them through the scanner, which holds at most one hour of state.
    """
    is_block_start = (
        row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("minute")) == 1
    )
    sorted_blocks = (
        repartition_across_cores(blocks.select(*_INPUT_COLUMNS, "settled"), *_BLOCK_KEY)
        .withColumns(
            {"paise": spike_rules.revenue_paise(), "opens_block": is_block_start}
        )
        .sortWithinPartitions(*_BLOCK_KEY, "minute")
    )
    schema = Table(
        "walked_minutes", {**dict(sorted_blocks.dtypes), **_SCAN_RESULT_TYPES}
    ).schema
    return sorted_blocks.mapInArrow(_make_block_scanner(), schema).select(
        *_INPUT_COLUMNS, *_SCAN_RESULT_TYPES
    )


def _get_settled_context(scanned: DataFrame, block_minutes: int) -> DataFrame:
    """Return each block's last hour of warm-up rows, with the owning block's current flag as ``settled``."""
    in_lookback = (
        col("minute") >= col("block") * block_minutes - spike_rules.BASELINE_MINUTES
    )
    in_last_hour = (
        col("minute")
        >= (col("block") + 1) * block_minutes - spike_rules.BASELINE_MINUTES
    )
    boundary_flags = scanned.filter(col("at_home") & in_last_hour).select(
        *_CHECK_KEY, col("flagged").alias("settled")
    )
    return scanned.filter(~col("at_home") & in_lookback).join(
        boundary_flags, _CHECK_KEY
    )


def _find_inconsistent_blocks(context: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        context.filter(col("flagged") != col("settled")).select(*_BLOCK_KEY).distinct()
    )


def _merge_rescanned_blocks(scanned: DataFrame, rescans: list[DataFrame]) -> DataFrame:
    """Return the rows from the latest scan of each block."""
    all_rescans = reduce(
        DataFrame.unionByName,
        (df.withColumn("walk", lit(n)) for n, df in enumerate(rescans)),
    )
    latest = all_rescans.withColumn(
        "latest", F.max("walk").over(Window.partitionBy(*_BLOCK_KEY))
    ).filter("walk = latest")
    unchanged = scanned.join(
        all_rescans.select(*_BLOCK_KEY).distinct(), _BLOCK_KEY, "left_anti"
    )
    return unchanged.unionByName(latest.drop("walk", "latest"))


def _scan_until_converged(blocks: DataFrame, block_minutes: int) -> DataFrame:
    """Rescan blocks until flags agree across block boundaries, and return the results without warm-up rows.

    Results before a series' first inconsistent block are final and are not recomputed. Each iteration
    writes only the blocks it rescans.
    """
    scanned = checkpoint_dataframe(
        _scan_blocks(blocks.withColumn("settled", lit(None).cast("boolean")))
    )
    inconsistent_blocks = _find_inconsistent_blocks(
        _get_settled_context(scanned, block_minutes)
    )
    if inconsistent_blocks.isEmpty():
        return scanned.filter("at_home")
    start_minute = F.min("block") * block_minutes - spike_rules.BASELINE_MINUTES
    rescan_starts = inconsistent_blocks.groupBy(*SERIES_KEY, "detector").agg(
        start_minute.alias("since")
    )
    pending = checkpoint_dataframe(
        scanned.join(rescan_starts, [*SERIES_KEY, "detector"])
        .filter("minute >= since")
        .drop("since")
    )
    context = _get_settled_context(pending, block_minutes)
    rescans = []
    while not inconsistent_blocks.isEmpty():
        corrected = pending.filter("at_home").unionByName(
            context, allowMissingColumns=True
        )
        rescans.append(
            checkpoint_dataframe(
                _scan_blocks(
                    corrected.join(inconsistent_blocks, _BLOCK_KEY, "left_semi")
                )
            )
        )
        context = _get_settled_context(
            _merge_rescanned_blocks(pending, rescans), block_minutes
        )
        inconsistent_blocks = _find_inconsistent_blocks(context)
    return _merge_rescanned_blocks(scanned, rescans).filter("at_home")


def check_without_incidents(
    minutes: DataFrame,
    block_minutes: int = BLOCK_MINUTES,
    warm_up_minutes: int = WARM_UP_MINUTES,
) -> DataFrame:
    """Check each minute against the preceding hour, excluding minutes flagged by the same detector.

    A row is reported as flagged if and only if the scan excluded it from later baselines.
    """
    if warm_up_minutes < spike_rules.BASELINE_MINUTES:
        raise ValueError(
            "the warm-up must cover the baseline of a block's first minute"
        )
    blocks = assign_overlapping_blocks(minutes, block_minutes, warm_up_minutes)
    detector_blocks = blocks.withColumn(
        "detector", explode(lit(list(spike_rules.DETECTORS)))
    )
    is_failure_detector = col("detector") == spike_rules.FAILURE_DETECTOR
    verdict = when(is_failure_detector, spike_rules.failure_verdict()).otherwise(
        spike_rules.revenue_verdict()
    )
    unflagged_status = when(
        verdict["threshold"].isNull(), spike_rules.INSUFFICIENT
    ).otherwise(spike_rules.NORMAL)
    checks = _scan_until_converged(detector_blocks, block_minutes).withColumns(
        {
            "window_start": from_interval_index(col("minute"), ONE_MINUTE),
            "verdict": verdict.withField(
                "status",
                when(col("flagged"), spike_rules.FLAGGED).otherwise(unflagged_status),
            ),
            "baseline_windows": col("baseline_windows").cast("int"),
            "current_orders": col("order_count"),
        }
    )
    return checks.select(*MINUTE_KEY, "verdict.*", *spike_rules.SAMPLE_COLUMNS)


def incident_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors on every minute, overall and per category, excluding flagged minutes from baselines."""
    deltas = filter_by_dimension(
        read_table(spark, data_dir, MINUTE_DELTAS), OVERALL, CATEGORY
    )
    return check_without_incidents(get_current_minutes(deltas))
