"""Run the detector continuously, either alongside ingestion or over a stream of minute deltas.

Alongside ingestion, passes run on processing time. Over a stream, they are scheduled at fixed event times,
based on the deltas' ``updated_at``, and see only the deltas committed by then. The verdicts are therefore
the same whether the stream runs live or catches up on a backlog. For a backlog, all due passes are
computed together in a single query plan.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
)

from tillbook.functions.clock import (
    EPOCH,
    ONE_MICROSECOND,
    ONE_MINUTE,
    floor_timestamp,
    from_interval_index,
    shift_timestamp,
    to_interval_index,
)
from tillbook.functions.spike_rules import (
    BASELINE_MINUTES,
    REVISION_HORIZON,
    SETTLING_TIME,
)
from tillbook.operators.minutes import OVERALL, filter_by_dimension, sum_deltas
from tillbook.operators.spikes import check_minutes
from tillbook.plans import defaults
from tillbook.plans.detection.passes import record_passes, run_detector_pass
from tillbook.sources.datasets import Workspace, read_table
from tillbook.sources.store import ConcurrentWriteError, Store, Transaction
from tillbook.sources.tables import CHECKS, DETECTOR, MINUTE_DELTAS, Table
from tillbook.sources.topic import Source, temporary_topic
from tillbook.streaming.runner import RunningStream, claim_batch

log = logging.getLogger(__name__)

LIVE_INTERVAL = timedelta(seconds=30)

# Deltas of the overall dimension, retained for future passes.
RECENT_DELTAS = Table("detector_deltas", MINUTE_DELTAS.fields, group=DETECTOR)

# File system errors surface as any of these, depending on whether Spark or the store raises them.
_STORAGE_ERRORS = (OSError, ConcurrentWriteError, PySparkException, Py4JJavaError)

_PASSES_DONE_KEY = "detector_passes_done"
_STREAM_CLOCK_KEY = "detector_stream_clock"

# Once a minute's window start is this old, no pass needs its row, either to evaluate it or as a baseline.
_DELTA_RETENTION = REVISION_HORIZON + BASELINE_MINUTES * ONE_MINUTE + ONE_MINUTE


def start_live_detector(
    store: Store,
    checkpoint: str,
    every: timedelta = LIVE_INTERVAL,
    clock: Callable[[], datetime | None] = partial(datetime.now, timezone.utc),
    on_attempt: Callable[[datetime, bool], object] = lambda now, succeeded: None,
) -> RunningStream:
    """Run a pass over the store's minute table on every trigger, so the heartbeat advances even without orders.

    A pass that hits a storage error is logged and commits nothing. The heartbeat is not updated until a later pass
    succeeds, which catches up because every pass evaluates the whole day. Passes are skipped while ``clock``
    returns None.
    """

    def attempt_pass(tick: DataFrame, batch_id: int) -> None:
        if (now := clock()) is None:
            return
        try:
            run_detector_pass(store, now, committed_by=now)
        except _STORAGE_ERRORS:
            log.exception(
                "the detector pass at %s failed; the next follows as usual",
                now.isoformat(),
            )
            on_attempt(now, False)
        else:
            on_attempt(now, True)

    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return RunningStream(ticks, attempt_pass, checkpoint, every)


@dataclass(frozen=True)
class PassTimes:
    """A schedule with pass 0 at ``first`` and another every ``interval``, up to ``last`` if it is set."""

    first: datetime
    interval: timedelta
    last: datetime | None = None

    def time_of(self, pass_number: int) -> datetime:
        return self.first + pass_number * self.interval

    def count_until(self, cutoff: datetime) -> int:
        """Return the number of passes scheduled at or before ``cutoff``."""
        return max(
            0, (min(cutoff, self.last or cutoff) - self.first) // self.interval + 1
        )

    def first_from(self, timestamp: Column) -> Column:
        """Return the number of the first pass scheduled at or after ``timestamp``."""
        return (
            to_interval_index(
                shift_timestamp(timestamp, EPOCH - self.first - ONE_MICROSECOND),
                self.interval,
            )
            + 1
        )


def compute_pass_checks(
    deltas: DataFrame, times: PassTimes, pass_numbers: range
) -> DataFrame:
    """Compute the checks for ``pass_numbers``, exploding each overall delta to only the passes that use it."""
    usable_from = greatest(
        shift_timestamp("window_start", SETTLING_TIME), col("updated_at")
    )
    start_pass = greatest(times.first_from(usable_from), lit(pass_numbers.start))
    stop_pass = least(
        times.first_from(shift_timestamp("window_start", _DELTA_RETENTION)),
        lit(pass_numbers.stop),
    )
    evaluated_at = shift_timestamp(
        from_interval_index(col("number"), times.interval), times.first - EPOCH
    ).alias("evaluated_at")
    pass_deltas = deltas.filter(start_pass < stop_pass).withColumn(
        "number", explode(sequence(start_pass, stop_pass - 1))
    )
    checks = check_minutes(
        sum_deltas(pass_deltas, evaluated_at, "window_start"), ["evaluated_at"]
    )
    return checks.filter(
        col("window_start")
        >= shift_timestamp(
            floor_timestamp("evaluated_at", ONE_MINUTE), -REVISION_HORIZON
        )
    )


def _run_due_passes(
    txn: Transaction, deltas: DataFrame, times: PassTimes, until: datetime
) -> None:
    due_passes = range(
        txn.base.marks.get(_PASSES_DONE_KEY, 0), times.count_until(until)
    )
    if due_passes:
        record_passes(
            txn,
            compute_pass_checks(deltas, times, due_passes),
            times.time_of(due_passes[0]),
            times.time_of(due_passes[-1]),
        )
        txn.marks[_PASSES_DONE_KEY] = due_passes.stop


def detect_batch(
    store: Store, times: PassTimes, deltas: DataFrame, batch_id: int = 0
) -> None:
    """Add a batch of deltas to the detector state and run the passes due before the latest ``updated_at``.

    Replayed batches are skipped by batch id. Every delta in a new batch, however late, counts in all future passes.
    """
    with store.transaction() as txn:
        new_deltas = filter_by_dimension(deltas, OVERALL)
        if not claim_batch(txn, DETECTOR, batch_id):
            return
        previous_micros = lit(txn.base.marks.get(_STREAM_CLOCK_KEY))
        latest_micros = new_deltas.agg(
            greatest(F.max(unix_micros("updated_at")), previous_micros)
        ).first()[0]
        if latest_micros is None:
            return
        txn.marks[_STREAM_CLOCK_KEY] = latest_micros
        all_deltas = txn.base.read(RECENT_DELTAS).unionByName(new_deltas)
        _run_due_passes(
            txn, all_deltas, times, EPOCH + (latest_micros - 1) * ONE_MICROSECOND
        )
        next_pass_time = times.time_of(txn.result().marks.get(_PASSES_DONE_KEY, 0))
        txn.replace(
            RECENT_DELTAS,
            all_deltas.filter(col("window_start") > next_pass_time - _DELTA_RETENTION),
        )


def start_detector(
    deltas: Source,
    store: Store,
    checkpoint: str,
    times: PassTimes,
    every: timedelta | None = None,
) -> RunningStream:
    """Start a stream that updates the verdicts and heartbeat from deltas ordered by ``updated_at``.

    The detector state is tied to the checkpoint, so the store rejects a stream with a different one.
    """
    return RunningStream(deltas, partial(detect_batch, store, times), checkpoint, every)


def run_remaining_passes(store: Store, times: PassTimes, until: datetime) -> None:
    """Run the passes up to ``until`` that no newer delta has triggered.

    All deltas up to that time must already have arrived.
    """
    with store.transaction() as txn:
        _run_due_passes(txn, txn.base.read(RECENT_DELTAS), times, until)


def stream_detector_passes(
    spark: SparkSession,
    data_dir: str,
    *,
    times: PassTimes = PassTimes(
        defaults.FIRST_PASS, defaults.PASS_INTERVAL, defaults.LAST_PASS
    ),
    batch_rows: int | None = None,
) -> DataFrame:
    """Replay the deltas and return the verdicts that a live detector running at ``times`` would have stored."""
    workspace = Workspace(spark, "detector-stream")
    deltas = filter_by_dimension(read_table(spark, data_dir, MINUTE_DELTAS), OVERALL)
    with temporary_topic(spark, MINUTE_DELTAS, "updated_at") as topic:
        start_detector(
            topic.publish(deltas, batch_rows).read_stream(),
            workspace.store,
            workspace.checkpoint,
            times,
        ).wait()
    if times.last:
        run_remaining_passes(workspace.store, times, times.last)
    return (
        workspace.store.snapshot().read(CHECKS).drop("detector_version", "explanation")
    )
