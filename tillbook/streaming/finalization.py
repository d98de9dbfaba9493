"""Publish immutable minute totals once, and route late events to a side output.

Lateness is determined by each event's own broker timestamp. Spark's built-in watermark would make it depend on
micro-batch boundaries instead, and would silently drop late events.

The broker guarantees ordering only within a partition, so a minute closes once the slowest partition has passed its
deadline. A partition that lags the latest message by more than ``PARTITION_IDLE_TIMEOUT`` is considered idle and no
longer blocks finalization. Until the stream has run that long, there may also be partitions it has not seen yet.
If an idle partition later delivers an event for a closed minute, that event also goes to the side output.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    unix_micros,
    when,
)

from tillbook.functions.clock import (
    ONE_MICROSECOND,
    ONE_MINUTE,
    floor_timestamp,
    shift_timestamp,
)
from tillbook.functions.spike_rules import SETTLING_TIME
from tillbook.functions.totals import (
    TOTAL_TYPES,
    completed_amount,
    event_totals,
    money_sum,
    summed_totals,
)
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import CONTENT_COLUMNS, get_first_deliveries
from tillbook.sources.datasets import Workspace, replayed_messages
from tillbook.sources.scratch import cached
from tillbook.sources.store import Snapshot, Store, Transaction
from tillbook.sources.tables import LEDGER, Table, received_day
from tillbook.sources.topic import Source
from tillbook.streaming.known_rows import DeduplicationLookup
from tillbook.streaming.runner import RunningStream

PARTITION_IDLE_TIMEOUT = timedelta(minutes=10)

_table = partial(Table, group="finalization")
COUNTED_IDS = _table(
    "counted_ids",
    {"event_id": "string", "received_at": "timestamp"},
    received_day,
    key="event_id",
)
OPEN_MINUTES = _table("open_minutes", {"window_start": "timestamp", **TOTAL_TYPES})
FINAL_MINUTES = _table("final_minutes", OPEN_MINUTES.fields)
LATE_EVENTS = _table(
    "late_events",
    {**LEDGER.fields, "window_start": "timestamp", "received_at": "timestamp"},
)

# Latest broker timestamp per partition, in microseconds. The row with a null id represents partitions not yet seen.
PARTITION_PROGRESS = _table(
    "partition_progress", {"partition_id": "bigint", "reached": "bigint"}
)

_CLOSED_BEFORE_KEY = "minutes_closed_before"
_MIN_WATERMARK = -(2**63)


def _lateness_deadline() -> Column:
    return shift_timestamp("window_start", SETTLING_TIME)


def _is_on_time() -> Column:
    return col("received_at") <= _lateness_deadline()


def _update_partition_watermarks(txn: Transaction, messages: DataFrame) -> int:
    """Save each partition's watermark and return the minimum across active partitions."""
    arrivals = messages.select(
        "partition_id", unix_micros("received_at").alias("reached")
    )
    watermark = col("reached")
    is_unseen_partition = col("partition_id").isNull()
    progress = txn.replace(
        PARTITION_PROGRESS,
        txn.base.read(PARTITION_PROGRESS)
        .unionByName(
            arrivals.withColumn(
                "partition_id", explode(array("partition_id", lit(None)))
            )
        )
        .groupBy("partition_id")
        .agg(
            when(is_unseen_partition, F.min(watermark))
            .otherwise(F.max(watermark))
            .alias("reached")
        ),
    )
    active_partitions = progress.filter(
        watermark
        >= progress.select(F.max(watermark)).scalar()
        - PARTITION_IDLE_TIMEOUT // ONE_MICROSECOND
    )
    return active_partitions.agg(
        coalesce(F.min(watermark), lit(_MIN_WATERMARK))
    ).first()[0]


def finalize_batch(
    store: Store,
    messages: DataFrame,
    batch_id: int = 0,
    known: DeduplicationLookup | None = None,
) -> None:
    """Aggregate a batch's new events and publish the minutes whose deadline all active partitions have passed."""
    events = get_first_deliveries(
        valid_orders(messages), *CONTENT_COLUMNS, "received_at"
    )
    with store.transaction() as txn, cached(events):
        previous_watermark = txn.base.marks.get(_CLOSED_BEFORE_KEY, _MIN_WATERMARK)
        txn.marks[_CLOSED_BEFORE_KEY] = max(
            previous_watermark, _update_partition_watermarks(txn, messages)
        )
        counted_ids = (
            known or DeduplicationLookup(COUNTED_IDS, valid_orders)
        ).of_batch(txn, events, events.count())
        deduplicated = events.join(counted_ids, "event_id", "left_anti")
        with cached(
            deduplicated.withColumn(
                "window_start", floor_timestamp("event_timestamp", ONE_MINUTE)
            )
        ) as new_events:
            is_on_time_and_open = _is_on_time() & (
                unix_micros(_lateness_deadline()) >= previous_watermark
            )
            txn.append(COUNTED_IDS, new_events)
            txn.append(LATE_EVENTS, new_events.filter(~is_on_time_and_open))
            batch_totals = (
                new_events.filter(is_on_time_and_open)
                .groupBy("window_start")
                .agg(*event_totals())
            )
            minutes = (
                batch_totals.unionByName(txn.base.read(OPEN_MINUTES))
                .groupBy("window_start")
                .agg(*summed_totals())
            )
            is_closed = (
                unix_micros(_lateness_deadline()) < txn.marks[_CLOSED_BEFORE_KEY]
            )
            txn.append(FINAL_MINUTES, minutes.filter(is_closed))
            txn.replace(OPEN_MINUTES, minutes.filter(~is_closed))


def start_finalization(
    messages: Source, store: Store, checkpoint: str, every: timedelta | None = None
) -> RunningStream:
    lookup = DeduplicationLookup(COUNTED_IDS, valid_orders, source=messages)
    return RunningStream(
        messages,
        partial(finalize_batch, store, known=lookup),
        checkpoint,
        every,
        on_end=lookup.close,
    )


def summarise_minutes(snapshot: Snapshot) -> DataFrame:
    """Return the on-time and late totals of every minute, whether finalized or still open.

    An on-time event delayed by an idle partition counts as on time here, although the published row excludes it.
    """
    side_output = snapshot.read(LATE_EVENTS)
    delayed_totals = (
        side_output.filter(_is_on_time()).groupBy("window_start").agg(*event_totals())
    )
    minutes = (
        snapshot.read(FINAL_MINUTES)
        .unionByName(snapshot.read(OPEN_MINUTES))
        .unionByName(delayed_totals)
    )
    return (
        minutes.unionByName(
            side_output.filter(~_is_on_time()), allowMissingColumns=True
        )
        .groupBy("window_start")
        .agg(
            *summed_totals(),
            count("status").alias("late_order_count"),
            money_sum(completed_amount()).alias("late_revenue"),
        )
    )


def stream_minute_finalization(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Stream the retained messages and return the on-time and late totals of every minute."""
    workspace = Workspace(spark, "finalization")
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        start_finalization(
            topic.read_stream(), workspace.store, workspace.checkpoint
        ).wait()
    return summarise_minutes(workspace.store.snapshot())
