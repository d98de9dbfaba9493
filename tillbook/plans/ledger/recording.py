"""The single write path for adding events and dead-letter messages to a store."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillbook.operators.joins import prefilter_by_batch_keys
from tillbook.operators.minutes import to_deltas, aggregate_by_minute
from tillbook.sources.store import Snapshot, Transaction, collect_partition_dates
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS, Table


def with_commit_metadata(txn: Transaction, minutes: DataFrame) -> DataFrame:
    """Convert minute aggregates to deltas with this transaction's version and the current timestamp."""
    return to_deltas(minutes, txn.base.version + 1, datetime.now(timezone.utc))


def should_maintain_minutes(snapshot: Snapshot) -> bool:
    """Return False if the store has a ledger but no minute table, since a new one would be incomplete."""
    return snapshot.has(MINUTE_DELTAS) or not snapshot.has(LEDGER)


def record_events(txn: Transaction, events: DataFrame) -> DataFrame:
    """Append new events to the ledger and their deltas to the minute table, and return the written events.

    The deltas are computed from the written rows, which keeps the two tables consistent.
    """
    written = txn.append(LEDGER, events)
    if should_maintain_minutes(txn.base):
        txn.append(
            MINUTE_DELTAS, with_commit_metadata(txn, aggregate_by_minute(written))
        )
    return written


def set_aside(txn: Transaction, table: Table, messages: DataFrame, count: int) -> None:
    """Append a batch of ``count`` messages to a dead-letter table, skipping those already stored.

    A replayed message keeps its broker timestamp, so only the batch's date partitions are checked for duplicates.
    """
    if txn.base.has(table):
        seen_ids = txn.base.read(
            table, collect_partition_dates(table, messages)
        ).select("message_id")
        messages = messages.join(
            prefilter_by_batch_keys(seen_ids, messages, "message_id", count),
            "message_id",
            "left_anti",
        )
    txn.append(table, table.conform(messages).distinct())
