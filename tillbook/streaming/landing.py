"""Raw ingestion path: land orders as sent, without business rules, using first-write-wins deduplication."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, when

from tillbook.functions.iso_time import wall_time
from tillbook.functions.order_rules import first_failed_rule, storage_rules
from tillbook.operators.decode import decode_orders
from tillbook.operators.identity import get_first_deliveries
from tillbook.plans.ledger.recording import set_aside
from tillbook.sources.datasets import Workspace, replayed_messages
from tillbook.sources.scratch import cached
from tillbook.sources.store import Store
from tillbook.sources.tables import RAW_ORDERS, UNSTORABLE
from tillbook.sources.topic import Source
from tillbook.streaming.known_rows import DeduplicationLookup
from tillbook.streaming.runner import RunningStream

log = logging.getLogger(__name__)


def _decode_raw_orders(messages: DataFrame) -> DataFrame:
    """Decode messages and set ``reason`` on those that fail a storage rule. Only those rows keep their payload."""
    return (
        decode_orders(messages.drop("message_key"), wall_time)
        .withColumns(
            {
                "reason": first_failed_rule(storage_rules()),
                "event_id": lower("event_id"),
            }
        )
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )


def _create_raw_order_lookup(source: Source | None = None) -> DeduplicationLookup:
    return DeduplicationLookup(
        RAW_ORDERS,
        lambda messages: _decode_raw_orders(messages).filter("reason IS NULL"),
        source=source,
    )


def land_batch(
    store: Store,
    messages: DataFrame,
    batch_id: int = 0,
    known: DeduplicationLookup | None = None,
) -> None:
    """Append the first delivery of each new id and quarantine unstorable messages for operator review.

    A batch with no new rows adds no table folders and makes no commit.
    """
    with store.transaction() as txn, cached(_decode_raw_orders(messages)) as decoded:
        message_count, unstorable_count = decoded.agg(
            count("*"), count("reason")
        ).first()
        storable = decoded.filter("reason IS NULL")
        landed_ids = (known or _create_raw_order_lookup()).of_batch(
            txn, storable, message_count - unstorable_count
        )
        first_deliveries = get_first_deliveries(storable, *RAW_ORDERS.columns[1:])
        txn.append(
            RAW_ORDERS, first_deliveries.join(landed_ids, "event_id", "left_anti")
        )
        if unstorable_count:
            set_aside(
                txn, UNSTORABLE, decoded.filter("reason IS NOT NULL"), unstorable_count
            )
    log.info(
        "batch %d: %d messages, %d unstorable",
        batch_id,
        message_count,
        unstorable_count,
    )


def start_landing(
    messages: Source,
    store: Store,
    checkpoint: str,
    every: timedelta | None = None,
    on_batch: Callable[[int], object] | None = None,
) -> RunningStream:
    """Start the landing stream. It can share a store with the ingest stream if it uses a separate checkpoint.

    ``on_batch`` is called with each batch id after the batch is saved and before it is checkpointed.
    """
    lookup = _create_raw_order_lookup(messages)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(store, batch, batch_id, lookup)
        if on_batch:
            on_batch(batch_id)

    return RunningStream(
        messages, process_batch, checkpoint, every, on_end=lookup.close
    )


def raw_order_landing(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Stream the retained messages into the raw order table and return its contents."""
    workspace = Workspace(spark, "landing").starting_from(data_dir, RAW_ORDERS)
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        start_landing(topic.read_stream(), workspace.store, workspace.checkpoint).wait()
    return workspace.store.snapshot().read(RAW_ORDERS)
