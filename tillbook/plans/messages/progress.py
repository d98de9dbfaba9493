"""Ingestion progress: compare the topic with the ledger to report consumer lag and batch outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillbook.functions.clock import floor_timestamp
from tillbook.functions.totals import coalesce_zero
from tillbook.operators.decode import checked_orders, is_valid
from tillbook.operators.identity import (
    CONTENT_COLUMNS,
    accepted_versions,
    find_conflicting_deliveries,
)
from tillbook.sources.datasets import read_messages, read_table
from tillbook.sources.scratch import cached, checkpoint_dataframe
from tillbook.sources.tables import LEDGER
from tillbook.sources.topic import BATCH_INTERVAL


def summarize_batch_outcomes(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the rejected, new, duplicate and conflicting messages in each ten-second batch.

    ``committed`` is false from the first batch with a conflict onward. Only deliveries of disputed ids are
    compared row by row; the duplicate count is derived by subtracting the other counts.
    """
    orders = checked_orders(messages).select(
        "message_id", "received_at", "rejection", "event_id", *CONTENT_COLUMNS
    )
    valid = orders.filter(is_valid())
    kinds = ("valid", "rejected", "new", "conflicting")
    with cached(orders), cached(accepted_versions(valid, ledger)) as versions:
        conflicting = find_conflicting_deliveries(
            valid, versions, versions.filter("disputed").count()
        )
        classified = (
            orders.select(
                "received_at",
                when(is_valid(), "valid").otherwise("rejected").alias("kind"),
            )
            .union(versions.filter("is_new").select("received_at", lit("new")))
            .union(conflicting.select("received_at", lit("conflicting")))
        )
        batches = checkpoint_dataframe(
            classified.groupBy(
                floor_timestamp("received_at", BATCH_INTERVAL).alias("batch_start")
            ).agg(
                *(
                    count_if(col("kind") == kind).alias(f"{kind}_count")
                    for kind in kinds
                )
            )
        )
    first_conflict_start = (
        batches.filter(col("conflicting_count") > 0)
        .select(F.min("batch_start"))
        .scalar()
    )
    return batches.select(
        "batch_start",
        (col("valid_count") + col("rejected_count")).alias("message_count"),
        "rejected_count",
        "new_count",
        (col("valid_count") - col("new_count") - col("conflicting_count")).alias(
            "duplicate_count"
        ),
        "conflicting_count",
        coalesce(col("batch_start") < first_conflict_start, lit(True)).alias(
            "committed"
        ),
    )


def compute_partition_backlogs(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each topic partition's offsets and its count of valid messages missing from ``ledger``.

    Deliveries are pre-aggregated by partition and event id, so a retried event is joined only once per partition.
    """
    valid_id = when(is_valid(), col("event_id")).alias("event_id")
    events = (
        checked_orders(messages)
        .groupBy("partition_id", valid_id)
        .agg(
            count("*").alias("messages"),
            F.min("log_offset").alias("lowest"),
            F.max("log_offset").alias("highest"),
            F.min("received_at").alias("received_at"),
        )
    )
    is_outstanding = col("event_id").isNotNull() & col("known").isNull()
    next_offset = F.max("highest") + 1
    return (
        events.join(
            ledger.select("event_id", lit(True).alias("known")), "event_id", "left"
        )
        .groupBy("partition_id")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("lowest").alias("first_offset"),
            next_offset.alias("next_offset"),
            coalesce_zero(F.sum(when(is_outstanding, col("messages")))).alias(
                "outstanding_count"
            ),
            coalesce(F.min(when(is_outstanding, col("lowest"))), next_offset).alias(
                "resume_offset"
            ),
            F.min(when(is_outstanding, col("received_at"))).alias(
                "oldest_outstanding_at"
            ),
        )
    )


def ingest_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch outcome counts for all retained messages, showing where ingestion would stop."""
    return summarize_batch_outcomes(
        read_messages(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of each topic partition and the offset from which ingestion must resume."""
    return compute_partition_backlogs(
        read_messages(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )
