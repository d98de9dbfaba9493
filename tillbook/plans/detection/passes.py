"""Detector passes: re-evaluate the last day so late-arriving events can revise earlier verdicts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.functions.clock import ONE_MINUTE, floor_datetime, utc_dates_between
from tillbook.functions.spike_rules import (
    BASELINE_MINUTES,
    CHECK_COLUMNS,
    DETECTOR_VERSION,
    FLAGGED,
    REVISION_HORIZON,
    SETTLING_TIME,
    explanation,
)
from tillbook.operators.minutes import get_overall_minutes
from tillbook.operators.spikes import check_minutes
from tillbook.plans import defaults
from tillbook.sources.datasets import Workspace
from tillbook.sources.store import Store, Transaction
from tillbook.sources.tables import CHECKS, HEARTBEAT, MINUTE_DELTAS

log = logging.getLogger(__name__)

CHECK_KEY = ("window_start", "detector", "detector_version")


def get_evaluation_horizon(now: datetime) -> tuple[datetime, datetime]:
    """Return the inclusive ``window_start`` bounds of the minutes evaluated by a pass at ``now``."""
    return floor_datetime(now, ONE_MINUTE) - REVISION_HORIZON, now - SETTLING_TIME


def merge_checks(existing_checks: DataFrame, new_checks: DataFrame) -> DataFrame:
    """Upsert checks, keeping the latest evaluation and preserving ``first_flagged_at``.

    ``new_checks`` must have ``evaluated_at`` and may contain the same check from multiple passes.
    """
    updates = new_checks.withColumns(
        {
            "detector_version": lit(DETECTOR_VERSION),
            "explanation": explanation(),
            "first_flagged_at": when(col("status") == FLAGGED, col("evaluated_at")),
            "fresh": lit(True),
        }
    )
    verdict = struct(*CHECK_COLUMNS, "explanation", "evaluated_at")
    existing_flagged_at = F.min(when(~col("fresh"), col("first_flagged_at")))
    merged = (
        existing_checks.withColumn("fresh", lit(False))
        .unionByName(updates)
        .groupBy(*CHECK_KEY)
        .agg(
            max_by(verdict, struct("fresh", "evaluated_at")).alias("latest"),
            coalesce(existing_flagged_at, F.min("first_flagged_at")).alias(
                "first_flagged_at"
            ),
        )
    )
    return CHECKS.conform(merged.select(*CHECK_KEY, "latest.*", "first_flagged_at"))


def record_passes(
    txn: Transaction,
    new_checks: DataFrame,
    first_pass_at: datetime,
    last_pass_at: datetime,
) -> dict[str, int]:
    """Write the checks and heartbeat for the passes from ``first_pass_at`` to ``last_pass_at``.

    Only date partitions within their evaluation horizons are rewritten. Returns the counts for the last pass.
    """
    days = utc_dates_between(
        get_evaluation_horizon(first_pass_at)[0],
        get_evaluation_horizon(last_pass_at)[1],
    )
    written = txn.replace(
        CHECKS, merge_checks(txn.base.read(CHECKS, days), new_checks), days
    )
    heartbeat = {
        "singleton": True,
        "last_successful_run": last_pass_at,
        "detector_version": DETECTOR_VERSION,
    }
    one_row = txn.base.spark.range(1, numPartitions=1)
    txn.replace(
        HEARTBEAT,
        one_row.withColumns({name: lit(value) for name, value in heartbeat.items()}),
    )
    is_last_pass = (col("evaluated_at") == last_pass_at) & (
        col("detector_version") == DETECTOR_VERSION
    )
    check_count, flagged_count = (
        written.filter(is_last_pass)
        .agg(count("*"), count_if(col("status") == FLAGGED))
        .first()
    )
    log.info(
        "detector pass at %s: %d checks, %d flagged",
        last_pass_at.isoformat(),
        check_count,
        flagged_count,
    )
    return {"checks": check_count, "flagged": flagged_count}


def run_detector_pass(
    store: Store, now: datetime, committed_by: datetime | None = None
) -> dict[str, int]:
    """Evaluate the minutes within the horizon of ``now`` using a single snapshot of the minute table.

    Verdicts and the heartbeat are committed atomically, even when there is nothing to evaluate, so a failed
    pass commits nothing and reruns are idempotent. Ingestion may run concurrently.
    If ``committed_by`` is set, deltas updated after that time are deferred to the next pass.
    """
    horizon_start, horizon_end = get_evaluation_horizon(now)
    history_start = horizon_start - BASELINE_MINUTES * ONE_MINUTE
    with store.transaction() as txn:
        deltas = txn.base.read(
            MINUTE_DELTAS, utc_dates_between(history_start, horizon_end)
        )
        if committed_by:
            deltas = deltas.filter(col("updated_at") <= committed_by)
        minutes = get_overall_minutes(
            deltas.filter(col("window_start").between(history_start, horizon_end))
        )
        checks = check_minutes(minutes).filter(col("window_start") >= horizon_start)
        return record_passes(txn, checks.withColumn("evaluated_at", lit(now)), now, now)


def detector_pass(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.STORED_UNTIL
) -> DataFrame:
    """Run one detector pass at ``now`` and return the full checks table."""
    store = (
        Workspace(spark, "detector")
        .starting_from(data_dir, MINUTE_DELTAS, CHECKS, HEARTBEAT)
        .store
    )
    run_detector_pass(store, now)
    return store.snapshot().read(CHECKS)
