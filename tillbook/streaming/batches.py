"""Decode a micro-batch of order messages and classify it against the ledger, computing each step once."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillbook.operators.decode import checked_orders, is_valid, valid_orders
from tillbook.operators.identity import (
    CONTENT_COLUMNS,
    accepted_versions,
    find_conflicting_deliveries,
    sieved_versions,
)
from tillbook.sources.scratch import cached
from tillbook.sources.store import Snapshot, Transaction
from tillbook.sources.tables import APPLIED_DECISIONS, LEDGER
from tillbook.sources.topic import Source
from tillbook.streaming.known_rows import DeduplicationLookup

# Up to this size, sorting the whole batch is faster than the extra stages that prefilter for duplicate ids.
MAX_UNSIEVED_ROWS = 300_000


@dataclass(frozen=True)
class ClassifiedBatch:
    """A batch with one ``deliveries`` row per message and one ``versions`` row per valid id.

    Only the counts are collected to the driver.
    """

    deliveries: DataFrame
    versions: DataFrame
    size: int
    rejected_count: int
    new_count: int
    disputed_count: int

    def rejected(self) -> DataFrame:
        return self.deliveries.filter(~is_valid())

    def conflicting(self) -> DataFrame:
        return find_conflicting_deliveries(
            self.deliveries.filter(is_valid()), self.versions, self.disputed_count
        )

    def new_events(self) -> DataFrame:
        """Return the first delivery of each id that is not yet in the ledger."""
        return self.versions.filter("is_new")


def create_ledger_lookup(source: Source | None = None) -> DeduplicationLookup:
    """Create the ledger lookup for a stream that records the first valid delivery of each id."""
    return DeduplicationLookup(LEDGER, valid_orders, CONTENT_COLUMNS, source)


def _clear_resolved_conflicts(versions: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Clear the ``disputed`` flag for ids that have an applied operator decision."""
    if not snapshot.has(APPLIED_DECISIONS):
        return versions
    with_decisions = versions.join(
        snapshot.read(APPLIED_DECISIONS).select("event_id", "decision_id"),
        "event_id",
        "left",
    )
    return with_decisions.withColumn(
        "disputed", col("disputed") & col("decision_id").isNull()
    ).drop("decision_id")


@contextmanager
def examined(
    messages: DataFrame, change: Transaction, known: DeduplicationLookup | None = None
) -> Iterator[ClassifiedBatch]:
    """Classify the messages and yield the batch, cached until the context exits."""
    deliveries = checked_orders(messages).select(
        "message_id", "received_at", "rejection", "event_id", *CONTENT_COLUMNS
    )
    with cached(deliveries):
        message_count, rejected_count = deliveries.agg(
            count("*"), count("rejection")
        ).first()
        orders = deliveries.filter(is_valid())
        ledger = (known or create_ledger_lookup()).of_batch(
            change, orders, message_count - rejected_count
        )
        resolve_versions = (
            sieved_versions if message_count > MAX_UNSIEVED_ROWS else accepted_versions
        )
        with cached(
            _clear_resolved_conflicts(resolve_versions(orders, ledger), change.base)
        ) as versions:
            new_count, disputed_count = versions.agg(
                count_if("is_new"), count_if("disputed")
            ).first()
            yield ClassifiedBatch(
                deliveries,
                versions,
                message_count,
                rejected_count,
                new_count,
                disputed_count,
            )
