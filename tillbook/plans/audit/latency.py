"""Measure the latency from publishing an event to its becoming visible in the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from tillbook.functions.clock import micros_between, seconds_between, utc_date
from tillbook.operators.quantiles import approx_percentiles, nearest_rank_percentiles
from tillbook.sources.datasets import Workspace, read_probes
from tillbook.sources.reports import Report
from tillbook.sources.scratch import cached


def aggregate_probe_events(sends: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the first send, last acknowledgement and first observation per run and lowercased sent event ID.

    Uses a union and one aggregation instead of a join, so duplicate sends and observations cannot
    cause fan-out. The inputs may be streaming DataFrames.
    """
    return (
        sends.unionByName(observations, allowMissingColumns=True)
        .groupBy("run_id", lower("event_id").alias("event_id"))
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.max("acked_at").alias("acked_at"),
            F.min("observed_at").alias("observed_at"),
        )
        .filter(col("sent_at").isNotNull())
    )


def compute_run_latencies(sent_events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank latency percentiles, durations and throughput for each run."""
    events = sent_events.withColumn("latency", micros_between("sent_at", "observed_at"))
    run_stats = events.groupBy("run_id").agg(
        count("*").alias("sent_events"),
        count("latency").alias("seen_events"),
        F.max("latency").alias("max"),
        seconds_between(F.min("sent_at"), F.max("acked_at")).alias("publish_seconds"),
        seconds_between(F.min("sent_at"), F.max("observed_at")).alias(
            "elapsed_seconds"
        ),
    )
    percentiles = nearest_rank_percentiles(
        events, ["run_id"], "latency", {"p50": 50, "p95": 95}
    )

    def compute_rate(count_col: str, duration_col: str) -> Column:
        return when(col(duration_col) > 0, col(count_col) / col(duration_col))

    return run_stats.join(percentiles, "run_id", "left").select(
        "run_id",
        "sent_events",
        "seen_events",
        (col("sent_events") == col("seen_events")).alias("complete"),
        *((col(name) / 1e6).alias(f"{name}_seconds") for name in ("p50", "p95", "max")),
        "publish_seconds",
        "elapsed_seconds",
        compute_rate("sent_events", "publish_seconds").alias("publish_rate"),
        compute_rate("seen_events", "elapsed_seconds").alias("completion_rate"),
    )


def report_latency(
    sends: DataFrame, observations: DataFrame, reports_dir: str
) -> Report:
    """Write a latency report with one row per run. A run fails if any of its events was never observed."""
    report = Report(sends.sparkSession, reports_dir, "ingest_latency")
    result = when(col("complete"), "passed").otherwise("failed")
    with cached(aggregate_probe_events(sends, observations).drop("event_id")) as events:
        report_df = report.save_rows(
            compute_run_latencies(events).withColumn("result", result)
        )
    total_runs, failed_runs = report_df.agg(
        count("*"), count_if(~col("complete"))
    ).first()
    return report.finish(
        passed=failed_runs == 0, runs=total_runs, failed_runs=failed_runs
    )


def ingest_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end latency and throughput of each benchmark run."""
    report = report_latency(
        *read_probes(spark, data_dir), Workspace(spark, "latency").reports
    )
    return report.rows.drop("result")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate latency percentiles by send date, across all runs."""
    return (
        aggregate_probe_events(*read_probes(spark, data_dir))
        .filter(col("observed_at").isNotNull())
        .withColumn("latency", seconds_between("sent_at", "observed_at"))
        .groupBy(utc_date("sent_at").alias("sent_date"))
        .agg(
            count("*").alias("event_count"),
            F.max("latency").alias("max_seconds"),
            *approx_percentiles(
                "latency", {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
            ),
        )
    )
