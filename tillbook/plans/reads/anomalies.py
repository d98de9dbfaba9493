"""Queries over the stored anomaly checks of the most recently run detector version."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, struct, when

from tillbook.functions.clock import seconds_between
from tillbook.functions.spike_rules import FLAGGED, INSUFFICIENT, NORMAL
from tillbook.operators.ranking import paginate
from tillbook.plans import defaults
from tillbook.plans.reads.metrics import LAST_DAY
from tillbook.plans.reads.parameters import Page, Period, validate_choice
from tillbook.sources.datasets import open_tables
from tillbook.sources.tables import CHECKS, HEARTBEAT

log = logging.getLogger(__name__)

ANY_STATUS = "all"
STATUS_CHOICES = (FLAGGED, NORMAL, INSUFFICIENT, ANY_STATUS)
DEFAULT_CHECKS_PAGE = Page(limit=20)

# A detector is unavailable if it has no heartbeat, and stale if its heartbeat is older than this.
DETECTOR_STALE_AFTER_SECONDS = 90
UNAVAILABLE = "unavailable"
RUNNING = "running"


def get_heartbeat_value(heartbeat: DataFrame, column: str) -> Column:
    """Return a column of the single-row heartbeat table as a scalar subquery, or null if the table is empty."""
    return heartbeat.select(column).scalar()


def detector_state(heartbeat: DataFrame, now: datetime) -> Column:
    age_seconds = seconds_between(
        get_heartbeat_value(heartbeat, "last_successful_run"), lit(now)
    )
    return (
        when(age_seconds.isNull(), UNAVAILABLE)
        .when(age_seconds > DETECTOR_STALE_AFTER_SECONDS, "stale")
        .otherwise(RUNNING)
    )


def filter_current_checks(
    checks: DataFrame, heartbeat: DataFrame, period: Period
) -> DataFrame:
    is_current_version = col("detector_version") == get_heartbeat_value(
        heartbeat, "detector_version"
    )
    return checks.filter(period.covers() & is_current_version)


def check_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count checks. Each minute has one check per detector."""
    return [
        count("*").alias("checked_count"),
        count_if(col("status") == INSUFFICIENT).alias("insufficient_count"),
        count_if(col("status") == FLAGGED).alias("flagged_count"),
        count_if(col("status") != INSUFFICIENT).alias("assessed_count"),
    ]


def paginate_checks(
    checks: DataFrame,
    heartbeat: DataFrame,
    period: Period,
    status: str = FLAGGED,
    page: Page = DEFAULT_CHECKS_PAGE,
) -> DataFrame:
    """Return one page of checks, newest first. The counts in each row cover the whole period, not the page."""
    validate_choice("status", status, STATUS_CHOICES)
    current_checks = filter_current_checks(checks, heartbeat, period)
    counts = current_checks.select(struct(*check_count_aggregates())).scalar()
    matching_checks = (
        current_checks
        if status == ANY_STATUS
        else current_checks.filter(col("status") == status)
    )
    newest_first = [desc("window_start"), asc("detector")]
    return (
        paginate(matching_checks, newest_first, page.limit, page.offset, "row_position")
        .withColumn(
            "last_successful_run", get_heartbeat_value(heartbeat, "last_successful_run")
        )
        .withColumn("counts", counts)
        .select(
            "*",
            "counts.checked_count",
            "counts.insufficient_count",
            "counts.flagged_count",
        )
        .drop("counts")
    )


def read_anomaly_page(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LAST_DAY,
    status: str = FLAGGED,
    page: Page = DEFAULT_CHECKS_PAGE,
) -> DataFrame:
    """Read the latest checks matching ``status`` with their evidence. With no heartbeat, warn and return no rows."""
    tables = open_tables(spark, data_dir, optional=[CHECKS, HEARTBEAT])
    heartbeat = tables.read(HEARTBEAT)
    if heartbeat.isEmpty():
        log.warning("the detector is unavailable: %s has no heartbeat", data_dir)
    return paginate_checks(
        tables.read(CHECKS, period.days), heartbeat, period, status, page
    )


def read_detector_health(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LAST_DAY,
    now: datetime = defaults.STORED_UNTIL,
) -> DataFrame:
    """Return one row with the detector's state and the period's check counts.

    This shows why a page of flagged checks is empty: no anomalies, insufficient data, or no running detector.
    """
    tables = open_tables(spark, data_dir, optional=[CHECKS, HEARTBEAT])
    heartbeat = tables.read(HEARTBEAT)
    counts = filter_current_checks(
        tables.read(CHECKS, period.days), heartbeat, period
    ).agg(*check_count_aggregates())
    return counts.select(
        detector_state(heartbeat, now).alias("detector_state"),
        *(
            get_heartbeat_value(heartbeat, name).alias(name)
            for name in ("detector_version", "last_successful_run")
        ),
        "*",
    )
