"""End-to-end pipeline from order messages to the raw table, ledger, minute metrics and detector verdicts."""

import json
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillbook.functions.clock import utc_dates_between
from tillbook.functions.spike_rules import (
    DETECTOR_VERSION,
    FAILURE_DETECTOR,
    REVENUE_DETECTOR,
)
from tillbook.functions.totals import TOTALS, completed_amount, money_sum
from tillbook.operators.minutes import OVERALL, filter_by_dimension, get_overall_minutes
from tillbook.plans import defaults
from tillbook.plans.detection.passes import get_evaluation_horizon, run_detector_pass
from tillbook.plans.reads.metrics import summary
from tillbook.plans.reads.parameters import Period
from tillbook.sources.datasets import Workspace, recorded_events, replayed_messages
from tillbook.sources.reports import Report, row_to_json, collect_scalars
from tillbook.sources.scratch import cached
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.tables import CHECKS, LEDGER, MINUTE_DELTAS, RAW_ORDERS
from tillbook.sources.topic import Topic
from tillbook.streaming.ingest import BatchOutcome, drain_topic, get_stopping_conflict
from tillbook.streaming.landing import start_landing


def run_landing_and_ingest(
    topic: Topic,
    store: Store,
    checkpoint_root: str,
    on_landed: Callable[[int], object] | None = None,
) -> list[BatchOutcome]:
    """Run landing and ingestion concurrently with separate checkpoints. A conflict stops only ingestion."""
    landing = start_landing(
        topic.read_stream(), store, f"{checkpoint_root}/landing", on_batch=on_landed
    )
    try:
        outcomes = drain_topic(topic, store, f"{checkpoint_root}/ingest")
        landing.wait()
    finally:
        landing.stop()
    return outcomes


def _revenue_by_missing_event(snapshot: Snapshot) -> DataFrame:
    """Sum ledger revenue in one scan, with a row per ``event`` missing from the raw table and one for the rest."""
    landed_ids = snapshot.read(RAW_ORDERS).select("event_id", lit(True).alias("landed"))
    missing_event = when(col("landed").isNull(), struct(*LEDGER.columns)).alias("event")
    events = recorded_events(snapshot).join(landed_ids, "event_id", "left")
    return events.groupBy(missing_event).agg(
        money_sum(completed_amount()).alias("revenue")
    )


def run_pipeline(
    topic: Topic, store: Store, checkpoint_root: str, reports_dir: str, now: datetime
) -> Report:
    """Land and ingest the topic, run a detector pass at ``now`` and reconcile the results.

    The report passes if revenue matches between the ledger and the minute table. Its rows are the accepted events
    missing from the raw table, such as those with a name over its length limit. Reruns are idempotent.
    """
    report = Report(store.spark, reports_dir, "run")
    outcomes = run_landing_and_ingest(topic, store, checkpoint_root)
    detector_result = run_detector_pass(store, now)

    snapshot = store.snapshot()
    period = Period.resolve(now=now)
    with cached(_revenue_by_missing_event(snapshot)) as revenues:
        missing_events = report.save_rows(
            revenues.filter(col("event").isNotNull()).select("event.*")
        )
        missing_count, ledger_revenue, minute_revenue, last_day_json = collect_scalars(
            missing_events.select(count("*")),
            revenues.select(money_sum("revenue")),
            filter_by_dimension(snapshot.read(MINUTE_DELTAS), OVERALL).select(
                money_sum("completed_revenue")
            ),
            summary(snapshot.read(MINUTE_DELTAS, period.days), period).select(
                row_to_json()
            ),
        )
    conflict = get_stopping_conflict(outcomes)
    return report.finish(
        passed=ledger_revenue == minute_revenue,
        accepted_events=sum(outcome.accepted for outcome in outcomes),
        stopped_by=conflict and str(conflict),
        events_missing_from_raw_table=missing_count,
        ledger_revenue=ledger_revenue,
        minute_table_revenue=minute_revenue,
        detector=detector_result,
        last_24_hours=json.loads(last_day_json, parse_float=Decimal),
    )


def read_minute_verdicts(snapshot: Snapshot, now: datetime) -> DataFrame:
    """Return the totals and each detector's stored verdict for the minutes in the evaluation horizon at ``now``."""
    first_minute, last_minute = get_evaluation_horizon(now)
    in_horizon = col("window_start").between(first_minute, last_minute)
    days = utc_dates_between(first_minute, last_minute)
    status_columns = {
        FAILURE_DETECTOR: "failure_status",
        REVENUE_DETECTOR: "revenue_status",
    }
    verdicts = (
        snapshot.read(CHECKS, days)
        .filter(in_horizon & (col("detector_version") == DETECTOR_VERSION))
        .groupBy("window_start")
        .pivot("detector", list(status_columns))
        .agg(F.max("status"))
        .withColumnsRenamed(status_columns)
    )
    minutes = get_overall_minutes(snapshot.read(MINUTE_DELTAS, days).filter(in_horizon))
    return minutes.select("window_start", *TOTALS).join(
        verdicts, "window_start", "left"
    )


def run_orders_to_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.TOPIC_END,
    batch_rows: int | None = None,
) -> DataFrame:
    """Run the full pipeline over the retained messages and return the last day's minute totals and verdicts."""
    workspace = Workspace(spark, "system")
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        run_pipeline(
            topic, workspace.store, workspace.checkpoint, workspace.reports, now
        )
    return read_minute_verdicts(workspace.store.snapshot(), now)
