"""Spike detection over the full history, overall and by dimension."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, pmod

from tillbook.functions.clock import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    floor_timestamp,
    to_interval_index,
)
from tillbook.functions.spike_rules import (
    FAILURE_DETECTOR,
    INSUFFICIENT,
    baseline_summary,
    enough_data,
    mean_revenue,
    revenue_stddev,
    revenue_verdict,
)
from tillbook.functions.totals import event_totals
from tillbook.operators.minutes import (
    CATEGORY,
    MINUTE_KEY,
    OVERALL,
    PRODUCT,
    SERIES_KEY,
    get_current_minutes,
    filter_by_dimension,
    get_overall_minutes,
    sum_deltas,
)
from tillbook.operators.raw_orders import filter_countable_orders, with_utc_timestamps
from tillbook.operators.spikes import check_minutes, apply_detectors, with_baseline
from tillbook.plans import defaults
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS, RAW_ORDERS

SEASONAL_DAYS = 7


def aggregate_by_hour(deltas: DataFrame) -> DataFrame:
    """Aggregate overall and per-category totals by UTC ``hour_start``."""
    hour_start = floor_timestamp("window_start", ONE_HOUR).alias("hour_start")
    return sum_deltas(
        filter_by_dimension(deltas, OVERALL, CATEGORY), hour_start, *SERIES_KEY
    )


def check_hours(hourly_totals: DataFrame) -> DataFrame:
    """Check revenue from ``aggregate_by_hour`` against the same hour on each of the previous seven days."""
    seasonal_window = (
        Window.partitionBy(
            *SERIES_KEY,
            pmod(to_interval_index("hour_start", ONE_HOUR), ONE_DAY // ONE_HOUR),
        )
        .orderBy(to_interval_index("hour_start", ONE_DAY))
        .rangeBetween(-SEASONAL_DAYS, -1)
    )
    return (
        hourly_totals.select("*", *baseline_summary(seasonal_window))
        .withColumn("verdict", revenue_verdict())
        .select(
            "hour_start",
            *SERIES_KEY,
            "completed_revenue",
            col("baseline_windows").alias("baseline_days"),
            "verdict.baseline_value",
            "verdict.threshold",
            "verdict.status",
        )
    )


def spike_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both detectors' verdicts and supporting metrics for every minute of the overall series."""
    return check_minutes(
        get_overall_minutes(read_table(spark, data_dir, MINUTE_DELTAS))
    )


def trailing_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing one-hour baseline per series and minute, and whether there is enough data to evaluate."""
    return with_baseline(
        get_current_minutes(read_table(spark, data_dir, MINUTE_DELTAS)), SERIES_KEY
    ).select(
        *MINUTE_KEY,
        "baseline_windows",
        "baseline_orders",
        "baseline_failures",
        mean_revenue().alias("mean_revenue"),
        revenue_stddev().alias("stddev_revenue"),
        col("order_count").alias("current_orders"),
        enough_data().alias("enough_data"),
    )


def dimension_spike_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each category and product where data is sufficient, to catch spikes masked by the overall totals."""
    minutes = get_current_minutes(
        filter_by_dimension(
            read_table(spark, data_dir, MINUTE_DELTAS), CATEGORY, PRODUCT
        )
    )
    checks = apply_detectors(
        with_baseline(minutes, SERIES_KEY).filter(enough_data()), *MINUTE_KEY
    )
    return checks.filter(col("status") != INSUFFICIENT)


def payment_failure_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    local_until: datetime = defaults.LOCAL_TIMESTAMPS_UNTIL,
    utc_offset: timedelta = defaults.SHOP_UTC_OFFSET,
) -> DataFrame:
    """Check the failure rate per payment method where data is sufficient, to identify provider outages.

    The minute table has no payment method dimension, so the totals are aggregated from raw orders.
    """
    orders = with_utc_timestamps(
        filter_countable_orders(read_table(spark, data_dir, RAW_ORDERS)),
        local_until,
        utc_offset,
    )
    minute = floor_timestamp("event_timestamp", ONE_MINUTE).alias("window_start")
    checks = check_minutes(
        orders.groupBy(minute, "payment_method").agg(*event_totals()),
        ["payment_method"],
    )
    is_conclusive_failure_check = (col("detector") == FAILURE_DETECTOR) & (
        col("status") != INSUFFICIENT
    )
    return checks.filter(is_conclusive_failure_check).drop("detector", "unit")


def seasonal_revenue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check hourly revenue, overall and per category, against a seasonal baseline so daily peaks are not flagged."""
    return check_hours(aggregate_by_hour(read_table(spark, data_dir, MINUTE_DELTAS)))
