"""Maintain per-category metrics over a one-hour sliding window from a stream of accepted events.

Events can arrive arbitrarily late, so windows could never be evicted from Spark's state store. State is kept in a
durable table instead: each batch adds to the affected windows and rewrites only their date partitions.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.clock import ONE_DAY, floor_timestamp
from tillbook.functions.totals import (
    TOTAL_TYPES,
    TOTALS,
    event_totals,
    metrics,
    summed_totals,
)
from tillbook.operators.minutes import CATEGORY, filter_by_dimension, sum_deltas
from tillbook.sources.datasets import (
    Workspace,
    find_changed_days,
    compute_day_checksums,
    stream_table,
)
from tillbook.sources.scratch import cached
from tillbook.sources.store import Store, collect_partition_dates
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS, Table, window_day
from tillbook.streaming.runner import RunningStream, claim_batch, register_source

WINDOW_MINUTES = 60
SLIDE_MINUTES = 5

TRAILING_HOURS = Table(
    "trailing_hours",
    {"window_start": "timestamp", "category": "string", **TOTAL_TYPES},
    day=window_day,
)

_REFRESHED_DAYS_KEY = "trailing_hours_refreshed_days"


def _slide_start(timestamp_col: str) -> Column:
    return floor_timestamp(timestamp_col, timedelta(minutes=SLIDE_MINUTES)).alias(
        "slide"
    )


def expand_to_sliding_windows(slide_totals: DataFrame) -> DataFrame:
    """Expand totals per ``slide`` and category to their windows. Only aggregates are replicated, not events."""
    window = F.window("slide", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")
    return slide_totals.select(
        window["start"].alias("window_start"), "category", *TOTALS
    )


def _sum_window_totals(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "category").agg(*summed_totals())


def add_batch(store: Store, events: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored window totals, skipping it if already processed."""
    slide_totals = events.groupBy(_slide_start("event_timestamp"), "category").agg(
        *event_totals()
    )
    with store.transaction() as txn, cached(
        expand_to_sliding_windows(slide_totals)
    ) as deltas:
        if claim_batch(txn, TRAILING_HOURS.name, batch_id):
            days = collect_partition_dates(TRAILING_HOURS, deltas)
            txn.replace(
                TRAILING_HOURS,
                _sum_window_totals(
                    txn.base.read(TRAILING_HOURS, days).unionByName(deltas)
                ),
                days,
            )


def _with_adjacent_days(days: set[str] | None, offset_days: int) -> set[str] | None:
    return days and days | {
        (date.fromisoformat(day) + offset_days * ONE_DAY).isoformat() for day in days
    }


def refresh_trailing_hours(store: Store) -> None:
    """Recompute the windows affected by changes to the store's minute table since the last refresh.

    A day's last windows extend into the next day. Safe to run concurrently with the ingest.
    """
    with store.transaction() as txn:
        register_source(txn, TRAILING_HOURS.name, MINUTE_DELTAS.name)
        days = _with_adjacent_days(
            find_changed_days(
                txn.base, MINUTE_DELTAS, txn.base.marks.get(_REFRESHED_DAYS_KEY, {})
            ),
            -1,
        )
        minute_deltas = filter_by_dimension(
            txn.base.read(MINUTE_DELTAS, _with_adjacent_days(days, 1)), CATEGORY
        )
        slide_totals = sum_deltas(
            minute_deltas,
            _slide_start("window_start"),
            col("dimension_value").alias("category"),
        )
        needs_refresh = (
            lit(True) if days is None else window_day().cast("string").isin(*days)
        )
        txn.replace(
            TRAILING_HOURS,
            _sum_window_totals(
                expand_to_sliding_windows(slide_totals).filter(needs_refresh)
            ),
            days,
        )
        txn.marks[_REFRESHED_DAYS_KEY] = compute_day_checksums(txn.base, MINUTE_DELTAS)


def start_trailing_hours(
    events: DataFrame, store: Store, checkpoint: str, every: timedelta | None = None
) -> RunningStream:
    """Start updating the window totals from a stream of deduplicated events, which may arrive out of order."""
    return RunningStream(events, partial(add_batch, store), checkpoint, every)


def stream_trailing_hour_metrics(
    spark: SparkSession, data_dir: str, *, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the ledger and return per-category metrics for one-hour windows starting on five-minute boundaries."""
    workspace = Workspace(spark, "trailing-hours")
    start_trailing_hours(
        stream_table(spark, data_dir, LEDGER, batch_bytes),
        workspace.store,
        workspace.checkpoint,
    ).wait()
    return (
        workspace.store.snapshot()
        .read(TRAILING_HOURS)
        .select("window_start", "category", *metrics())
    )
