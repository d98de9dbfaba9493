"""Main ingestion job: deduplicate order messages into the ledger and update the minute metrics.

An id redelivered with different content is treated as a producer error, not an update. The job fails
closed: it commits the events received before that message's ten-second interval and stops.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.clock import EPOCH, to_interval_index
from tillbook.functions.totals import metrics
from tillbook.operators.minutes import MINUTE_KEY, get_current_minutes
from tillbook.plans.ledger.recording import record_events
from tillbook.sources.datasets import Workspace, replayed_messages
from tillbook.sources.store import Store
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS
from tillbook.sources.topic import BATCH_INTERVAL, Source, Topic
from tillbook.streaming.batches import examined, create_ledger_lookup
from tillbook.streaming.known_rows import DeduplicationLookup
from tillbook.streaming.runner import RunningStream

log = logging.getLogger(__name__)


class PayloadConflictError(ValueError):
    """An event id was reused with different content. Nothing received at or after ``stopped_at`` was committed."""

    def __init__(self, event_id: str, message_id: int, stopped_at: datetime):
        super().__init__(
            f"message {message_id} reuses event id {event_id} with other content; "
            f"ingestion stopped at {stopped_at.isoformat()}"
        )
        self.event_id = event_id
        self.message_id = message_id
        self.stopped_at = stopped_at


@dataclass(frozen=True)
class BatchOutcome:
    batch_id: int
    messages: int
    rejected: int
    accepted: int
    conflict: PayloadConflictError | None


def _find_first_conflict(conflicts: DataFrame) -> PayloadConflictError:
    interval_index = to_interval_index("received_at", BATCH_INTERVAL).alias("interval")
    earliest = (
        conflicts.orderBy("received_at", "message_id")
        .select("event_id", "message_id", interval_index)
        .first()
    )
    return PayloadConflictError(
        earliest.event_id,
        earliest.message_id,
        EPOCH + earliest.interval * BATCH_INTERVAL,
    )


def ingest_batch(
    store: Store,
    messages: DataFrame,
    batch_id: int = 0,
    known: DeduplicationLookup | None = None,
) -> BatchOutcome:
    """Atomically commit a batch's new events, up to its first conflict, to the ledger and minute table."""
    with store.transaction() as txn, examined(messages, txn, known) as batch:
        new_events, accepted_count, conflict = batch.new_events(), batch.new_count, None
        if batch.disputed_count:
            conflict = _find_first_conflict(batch.conflicting())
            new_events = new_events.filter(col("received_at") < conflict.stopped_at)
            accepted_count = new_events.count()
        if accepted_count or not txn.base.has(LEDGER):
            record_events(txn, new_events)
    log.info(
        "batch %d: %d messages, %d rejected, %d accepted",
        batch_id,
        batch.size,
        batch.rejected_count,
        accepted_count,
    )
    return BatchOutcome(
        batch_id, batch.size, batch.rejected_count, accepted_count, conflict
    )


def start_ingest(
    messages: Source,
    store: Store,
    checkpoint: str,
    every: timedelta | None = None,
    on_batch: Callable[[BatchOutcome], object] | None = None,
) -> RunningStream:
    """Ingest a stream of messages until it is drained, or indefinitely if ``every`` is set.

    Waiting on the stream raises ``PayloadConflictError`` if a conflict stopped it. The conflicting batch is not
    checkpointed, so a restart hits the same conflict and stops again.
    """
    lookup = create_ledger_lookup(messages)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcome = ingest_batch(store, batch, batch_id, lookup)
        if on_batch:
            on_batch(outcome)
        if outcome.conflict:
            raise outcome.conflict

    return RunningStream(
        messages, process_batch, checkpoint, every, on_end=lookup.close
    )


def drain_topic(topic: Topic, store: Store, checkpoint: str) -> list[BatchOutcome]:
    """Ingest until the topic is drained or a conflict stops the stream. The last outcome holds the conflict, if any."""
    outcomes: list[BatchOutcome] = []
    try:
        start_ingest(
            topic.read_stream(), store, checkpoint, on_batch=outcomes.append
        ).wait()
    except PayloadConflictError as conflict:
        log.warning("%s", conflict)
    return outcomes


def get_stopping_conflict(outcomes: list[BatchOutcome]) -> PayloadConflictError | None:
    return outcomes[-1].conflict if outcomes else None


def order_stream_ingest(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Stream the retained messages into the existing ledger and minute table, and return the minute metrics."""
    workspace = Workspace(spark, "ingest").starting_from(
        data_dir, LEDGER, MINUTE_DELTAS
    )
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        drain_topic(topic, workspace.store, workspace.checkpoint)
    return get_current_minutes(workspace.store.snapshot().read(MINUTE_DELTAS)).select(
        *MINUTE_KEY, *metrics()
    )
