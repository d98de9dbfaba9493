"""Reports on the verdicts stored by previous detector passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillbook.functions.clock import (
    ONE_MINUTE,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tillbook.functions.spike_rules import FLAGGED
from tillbook.plans.reads.anomalies import check_count_aggregates, get_heartbeat_value
from tillbook.sources.datasets import open_tables, read_table
from tillbook.sources.tables import CHECKS, HEARTBEAT


def anomaly_check_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise check counts, withdrawn flags and detection latency by day, detector and version.

    Each group has at most one check per minute of the day, so an exact median is cheap to compute.
    """
    is_withdrawn = col("first_flagged_at").isNotNull() & (col("status") != FLAGGED)
    return (
        read_table(spark, data_dir, CHECKS)
        .withColumn(
            "delay",
            seconds_between(
                shift_timestamp("window_start", ONE_MINUTE), "first_flagged_at"
            ),
        )
        .groupBy(
            utc_date("window_start").alias("check_date"), "detector", "detector_version"
        )
        .agg(
            *check_count_aggregates(),
            count_if(is_withdrawn).alias("withdrawn_count"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias(
                "median_delay_seconds"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def detector_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retired detector version's verdicts with the current version's for the same minutes."""
    snapshot = open_tables(spark, data_dir, CHECKS, HEARTBEAT)
    checks = snapshot.read(CHECKS)
    join_keys = ["window_start", "detector"]
    is_current = col("detector_version") == get_heartbeat_value(
        snapshot.read(HEARTBEAT), "detector_version"
    )
    current_checks = checks.filter(is_current).select(
        *join_keys, col("status").alias("current_status")
    )
    retired_checks = checks.filter(~is_current).select(
        *join_keys,
        col("detector_version").alias("other_version"),
        col("status").alias("other_status"),
    )
    return (
        retired_checks.join(current_checks, join_keys, "left")
        .fillna({"current_status": "unchecked"})
        .groupBy("other_version", "detector", "other_status", "current_status")
        .agg(
            count("*").alias("check_count"),
            F.min("window_start").alias("first_minute"),
            F.max("window_start").alias("last_minute"),
        )
    )
