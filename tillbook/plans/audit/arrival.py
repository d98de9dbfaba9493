"""Check that published events reached the ledger and the raw table, and reconcile the two tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, struct, when

from tillbook.functions.clock import seconds_between, local_to_utc
from tillbook.functions.totals import completed_amount, money_sum
from tillbook.operators.joins import prefilter_by_batch_keys, salted_join
from tillbook.sources.datasets import (
    open_tables,
    read_events,
    read_table,
    recorded_events,
)
from tillbook.sources.reports import Report, collect_scalars
from tillbook.sources.store import Snapshot
from tillbook.sources.tables import ARCHIVE, LEDGER, PROBE_SENDS, RAW_ORDERS


def _aggregate_published_events(sends: DataFrame) -> DataFrame:
    return sends.groupBy("run_id", lower("event_id").alias("event_id")).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max(completed_amount()).alias("revenue"),
    )


def _prefilter_by_sends(sends: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Prefilter ``tables`` by sent event ID. Runs are usually far smaller, so this avoids shuffling whole tables."""
    sent_ids = sends.select(lower("event_id").alias("event_id"))
    send_count = sends.count()
    return [
        prefilter_by_batch_keys(table, sent_ids, "event_id", send_count)
        for table in tables
    ]


def missing_events(
    sends: DataFrame, events: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Return each run's published events that are missing from the ledger or the raw table."""
    tables_by_flag = dict(
        zip(("in_ledger", "in_raw"), _prefilter_by_sends(sends, events, raw_orders))
    )
    published_df = _aggregate_published_events(sends)
    for flag_col, table in tables_by_flag.items():
        stored_ids = table.select("event_id", lit(True).alias(flag_col))
        published_df = salted_join(
            published_df,
            stored_ids,
            ["event_id"],
            spread_by="run_id",
            salts=1,
            how="left",
        )
    return (
        published_df.fillna(False, list(tables_by_flag))
        .filter(~(col("in_ledger") & col("in_raw")))
        .select("run_id", "event_id", *tables_by_flag, "first_sent_at")
    )


def check_cohorts(sends: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each run's expected event count and completed revenue with the ledger."""
    [candidates_df] = _prefilter_by_sends(sends, events)
    stored_df = candidates_df.select(
        "event_id", "status", completed_amount().alias("stored_revenue")
    )
    run_totals = (
        _aggregate_published_events(sends)
        .join(stored_df, "event_id", "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("expected_count"),
            money_sum("revenue").alias("expected_revenue"),
            count("status").alias("ledger_count"),
            money_sum("stored_revenue").alias("ledger_revenue"),
        )
    )
    counts_match = col("expected_count") == col("ledger_count")
    return run_totals.withColumn(
        "passed", counts_match & (col("expected_revenue") == col("ledger_revenue"))
    )


def verify_runs(sends: DataFrame, snapshot: Snapshot, reports_dir: str) -> Report:
    """Write a report of missing events. It passes if every run was fully ingested on both paths."""
    report = Report(snapshot.spark, reports_dir, "arrival")
    events = recorded_events(snapshot)
    missing_count, failed_runs = collect_scalars(
        report.save_rows(
            missing_events(sends, events, snapshot.read(RAW_ORDERS))
        ).select(count("*")),
        check_cohorts(sends, events).select(count_if(~col("passed"))),
    )
    return report.finish(
        passed=not missing_count and not failed_runs,
        missing_events=missing_count,
        failed_runs=failed_runs,
    )


def compare_raw_to_ledger(raw_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Find and classify mismatches between the raw table and the ledger. Raw timestamps are treated as UTC."""
    content = struct("product", "category", "status", "total_amount")
    raw_df = raw_orders.select(
        "event_id",
        content.alias("raw"),
        local_to_utc("event_timestamp").alias("raw_time"),
    )
    ledger_df = events.select("event_id", content.alias("ledger"), "event_timestamp")
    mismatch_type = (
        when(col("ledger").isNull(), "raw_only")
        .when(col("raw").isNull(), "ledger_only")
        .when(col("raw") != col("ledger"), "content")
        .when(~col("raw_time").eqNullSafe(col("event_timestamp")), "time")
    )
    return (
        raw_df.join(ledger_df, "event_id", "full")
        .select(
            "event_id",
            mismatch_type.alias("finding"),
            col("raw.total_amount").alias("raw_amount"),
            col("ledger.total_amount").alias("ledger_amount"),
            seconds_between("event_timestamp", "raw_time").alias("shift_seconds"),
        )
        .filter(col("finding").isNotNull())
    )


def ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published events that are missing from the ledger or the raw table."""
    snapshot = open_tables(
        spark, data_dir, PROBE_SENDS, LEDGER, RAW_ORDERS, optional=[ARCHIVE]
    )
    return missing_events(
        snapshot.read(PROBE_SENDS), recorded_events(snapshot), snapshot.read(RAW_ORDERS)
    )


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ledger matches each published run's event count and completed revenue exactly."""
    return check_cohorts(
        read_table(spark, data_dir, PROBE_SENDS), read_events(spark, data_dir)
    )


def raw_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-level mismatches between the two ingestion paths."""
    snapshot = open_tables(spark, data_dir, RAW_ORDERS, LEDGER, optional=[ARCHIVE])
    return compare_raw_to_ledger(snapshot.read(RAW_ORDERS), recorded_events(snapshot))
