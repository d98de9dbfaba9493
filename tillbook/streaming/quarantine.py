"""Streaming ingest that quarantines invalid and conflicting messages instead of failing."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillbook.operators.joins import prefilter_by_batch_keys
from tillbook.plans.ledger.recording import record_events, set_aside
from tillbook.sources.datasets import Workspace, replayed_messages
from tillbook.sources.scratch import cached
from tillbook.sources.store import Store
from tillbook.sources.tables import LEDGER, QUARANTINE
from tillbook.sources.topic import Source
from tillbook.streaming.batches import examined, create_ledger_lookup
from tillbook.streaming.known_rows import DeduplicationLookup
from tillbook.streaming.runner import RunningStream

log = logging.getLogger(__name__)

CONFLICT = "conflict"


def quarantine_batch(
    store: Store,
    messages: DataFrame,
    batch_id: int = 0,
    known: DeduplicationLookup | None = None,
) -> None:
    """Commit a batch's new events and quarantined messages in one transaction.

    The quarantine reason for an invalid message is the first rule it fails. On conflict, the accepted version is kept.
    Payloads make up most of a batch's size and few are needed, so they are re-read rather than cached.
    """
    with store.transaction() as txn, examined(messages, txn, known) as batch:
        if batch.new_count or not txn.base.has(LEDGER):
            record_events(txn, batch.new_events())
        bad_records = (
            batch.rejected().unionByName(batch.conflicting())
            if batch.disputed_count
            else batch.rejected()
        )
        with cached(
            bad_records.select(
                "message_id", coalesce("rejection", lit(CONFLICT)).alias("reason")
            )
        ) as reasons:
            bad_count = reasons.count()
            if bad_count:
                raw_messages = prefilter_by_batch_keys(
                    messages, reasons, "message_id", bad_count
                )
                with cached(
                    raw_messages.join(reasons.distinct(), "message_id")
                ) as quarantine_df:
                    set_aside(txn, QUARANTINE, quarantine_df, bad_count)
    log.info(
        "batch %d: %d messages, %d quarantined, %d accepted",
        batch_id,
        batch.size,
        bad_count,
        batch.new_count,
    )


def start_quarantining_ingest(
    messages: Source, store: Store, checkpoint: str, every: timedelta | None = None
) -> RunningStream:
    """Start an ingest that quarantines bad records. Run it instead of the strict ingest, not alongside it."""
    ledger_lookup = create_ledger_lookup(messages)
    return RunningStream(
        messages,
        partial(quarantine_batch, store, known=ledger_lookup),
        checkpoint,
        every,
        on_end=ledger_lookup.close,
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Replay the retained messages against the stored ledger and return the quarantine table."""
    workspace = Workspace(spark, "quarantine").starting_from(data_dir, LEDGER)
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        start_quarantining_ingest(
            topic.read_stream(), workspace.store, workspace.checkpoint
        ).wait()
    return workspace.store.snapshot().read(QUARANTINE)
