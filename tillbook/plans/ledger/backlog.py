"""Ingest a message backlog into the ledger as a single batch, or preview its effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from tillbook.functions.order_rules import failed_rules
from tillbook.functions.totals import TOTAL_TYPES, TOTALS, metrics
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import (
    CONTENT_COLUMNS,
    accepted_versions,
    get_undisputed_new_events,
)
from tillbook.operators.minutes import (
    MINUTE_KEY,
    get_current_minutes,
    aggregate_by_minute,
)
from tillbook.plans.ledger.recording import record_events
from tillbook.sources.datasets import Workspace, open_tables, read_messages, read_table
from tillbook.sources.reports import Report
from tillbook.sources.scratch import cached
from tillbook.sources.store import Store
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS


def append_backlog(store: Store, messages: DataFrame, reports: str) -> Report:
    """Append the new events in ``messages`` in a single commit and return them as the report's rows.

    Delivery order is ignored, so an event id with conflicting payloads is withheld entirely.
    """
    report = Report(store.spark, reports, "backlog")
    with store.transaction() as txn:
        with cached(
            accepted_versions(valid_orders(messages), txn.base.read(LEDGER)).filter(
                "is_new"
            )
        ) as new_versions:
            accepted_count, withheld_count = new_versions.agg(
                count_if(~col("disputed")), count_if("disputed")
            ).first()
            report.rows = record_events(txn, get_undisputed_new_events(new_versions))
    return report.finish(accepted_events=accepted_count, withheld_ids=withheld_count)


def disputed_ids(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per event id with conflicting versions across the valid messages and the ledger."""
    incoming_events = valid_orders(messages).select(
        *LEDGER.columns, lit(True).alias("is_message")
    )
    existing_events = ledger.withColumn("is_message", lit(False))
    versions = (
        incoming_events.unionByName(existing_events)
        .groupBy(*LEDGER.columns)
        .agg(
            count_if("is_message").alias("messages"),
            bool_or(~col("is_message")).alias("stored"),
        )
    )
    constant_fields = {name: F.min(name) == F.max(name) for name in CONTENT_COLUMNS}
    return (
        versions.groupBy("event_id")
        .agg(
            count("*").alias("version_count"),
            F.sum("messages").alias("message_count"),
            bool_or("stored").alias("in_ledger"),
            failed_rules(constant_fields).alias("differing_fields"),
        )
        .filter(col("version_count") > 1)
    )


def find_revised_minutes(new_events: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the old and updated metrics for the minute rows in ``deltas`` affected by ``new_events``."""
    increments = aggregate_by_minute(new_events).select(
        *MINUTE_KEY, struct(*TOTALS).alias("added")
    )
    revised = (
        get_current_minutes(deltas)
        .join(increments, list(MINUTE_KEY))
        .select(
            *MINUTE_KEY,
            col("order_count").alias("old_order_count"),
            col("completed_revenue").alias("old_revenue"),
            *(
                (col(name) + col("added")[name]).cast(dtype).alias(name)
                for name, dtype in TOTAL_TYPES.items()
            ),
        )
    )
    return revised.select(*MINUTE_KEY, "old_order_count", "old_revenue", *metrics())


def ledger_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added to the ledger when all retained messages are appended as one batch."""
    workspace = Workspace(spark, "backlog").starting_from(data_dir, LEDGER)
    return append_backlog(
        workspace.store, read_messages(spark, data_dir), workspace.reports
    ).rows


def payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids with conflicting payloads and the fields that differ, to diagnose why ingestion stopped."""
    return disputed_ids(
        read_messages(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


def late_minute_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving events in the backlog would revise existing minute rows."""
    snapshot = open_tables(spark, data_dir, LEDGER, MINUTE_DELTAS)
    versions = accepted_versions(
        valid_orders(read_messages(spark, data_dir)), snapshot.read(LEDGER)
    )
    return find_revised_minutes(
        get_undisputed_new_events(versions), snapshot.read(MINUTE_DELTAS)
    )
