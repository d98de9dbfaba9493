"""Recovery drills for the streaming jobs: checkpoint loss, commit failures and a pause for compaction."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillbook.functions.clock import floor_datetime, seconds_between, utc_date
from tillbook.functions.spike_rules import DETECTOR_VERSION, FLAGGED, INSUFFICIENT
from tillbook.functions.totals import (
    TOTALS,
    completed_amount,
    money_sum,
    coalesce_zero,
    summed_totals,
)
from tillbook.operators.minutes import OVERALL, filter_by_dimension
from tillbook.plans import defaults
from tillbook.plans.ledger.compaction import compact_store
from tillbook.plans.reads.anomalies import DETECTOR_STALE_AFTER_SECONDS
from tillbook.sources.datasets import Workspace, read_table, replayed_messages
from tillbook.sources.reports import Report
from tillbook.sources.store import Snapshot, Store, Transaction
from tillbook.sources.tables import (
    CHECKS,
    HEARTBEAT,
    LEDGER,
    MESSAGES,
    MINUTE_DELTAS,
    RAW_ORDERS,
)
from tillbook.sources.topic import BATCH_INTERVAL, Topic, temporary_topic
from tillbook.streaming.detector import LIVE_INTERVAL, PassTimes, start_live_detector
from tillbook.streaming.end_to_end import run_landing_and_ingest
from tillbook.streaming.ingest import drain_topic

log = logging.getLogger(__name__)


class InjectedCommitError(OSError):
    """Raised by ``FailingCommitStore`` to simulate a commit failure."""


class FailingCommitStore(Store):
    """A store whose transactions write all their data but fail to commit while ``is_down`` returns True."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        is_down: Callable[[], bool] = lambda: True,
    ):
        super().__init__(spark, location)
        self._is_down = is_down

    def commit(self, txn: Transaction) -> None:
        if self._is_down():
            raise InjectedCommitError(f"injected failure before the commit of {txn.id}")
        super().commit(txn)


def split_at_outage(
    messages: DataFrame, outage: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the messages into those whose batch interval had ended when the outage began, and the rest."""
    is_before_outage = col("received_at") < floor_datetime(outage, BATCH_INTERVAL)
    return messages.filter(is_before_outage), messages.filter(~is_before_outage)


def replay_after_checkpoint_loss(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Ingest the whole topic twice, each time from an empty checkpoint, and return the totals after each run."""
    workspace = Workspace(spark, "replay").starting_from(
        data_dir, LEDGER, MINUTE_DELTAS
    )

    def run_ingest(topic: Topic, run_number: int) -> DataFrame:
        outcomes = drain_topic(
            topic, workspace.store, f"{workspace.checkpoint}-{run_number}"
        )
        snapshot = workspace.store.snapshot()
        dimension_totals = (
            snapshot.read(MINUTE_DELTAS).groupBy("dimension").agg(*summed_totals())
        )
        return dimension_totals.select(
            lit(run_number).alias("run_number"),
            "dimension",
            lit(sum(outcome.accepted for outcome in outcomes))
            .cast("bigint")
            .alias("accepted_events"),
            snapshot.read(LEDGER).select(count("*")).scalar().alias("ledger_rows"),
            *TOTALS,
        )

    with replayed_messages(spark, data_dir, batch_rows) as replay_topic:
        return run_ingest(replay_topic, 1).unionByName(run_ingest(replay_topic, 2))


def _reconciliation_totals(stage: str, snapshot: Snapshot) -> DataFrame:
    overall_deltas = filter_by_dimension(snapshot.read(MINUTE_DELTAS), OVERALL)
    return (
        snapshot.read(LEDGER)
        .unionByName(overall_deltas, allowMissingColumns=True)
        .select(
            lit(stage).alias("stage"),
            count("status").alias("ledger_rows"),
            money_sum(completed_amount()).alias("ledger_revenue"),
            coalesce_zero(F.sum("order_count")).alias("order_count"),
            money_sum("completed_revenue").alias("completed_revenue"),
        )
    )


def run_commit_failure_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    outage: datetime = defaults.OUTAGE_START,
    batch_rows: int | None = None,
) -> DataFrame:
    """Fail a batch between write and commit, and return the totals readers see before, after, and after a retry.

    If no new events follow the outage, there is no commit to fail. This is logged as a warning and noted in the report.
    """
    workspace = Workspace(spark, "commit-failure").starting_from(
        data_dir, LEDGER, MINUTE_DELTAS
    )
    earlier_messages, remaining_messages = split_at_outage(
        read_table(spark, data_dir, MESSAGES), outage
    )
    report = Report(spark, workspace.reports, "commit_failure")
    with temporary_topic(spark) as topic:
        drain_topic(
            topic.publish(earlier_messages, batch_rows),
            workspace.store,
            workspace.checkpoint,
        )
        before_failure = _reconciliation_totals("before", workspace.store.snapshot())
        failing_store, failure_message = (
            FailingCommitStore(spark, str(workspace.store.root)),
            None,
        )
        try:
            drain_topic(
                topic.publish(remaining_messages, batch_rows),
                failing_store,
                workspace.checkpoint,
            )
            log.warning(
                "no failure was injected, because no batch after the outage had anything to commit"
            )
        except InjectedCommitError as error:
            failure_message = str(error)
            log.info("%s", failure_message)
        after_failure = _reconciliation_totals(
            "after_failure", workspace.store.snapshot()
        )
        drain_topic(topic, workspace.store, workspace.checkpoint)
    report.finish(passed=failure_message is not None, injected_failure=failure_message)
    return before_failure.unionByName(after_failure).unionByName(
        _reconciliation_totals("after_retry", workspace.store.snapshot())
    )


def _detector_state(
    pass_time: datetime, succeeded: bool, snapshot: Snapshot
) -> DataFrame:
    checks = snapshot.read(CHECKS).filter(col("detector_version") == DETECTOR_VERSION)
    attempt_columns = {"pass_time": lit(pass_time), "succeeded": lit(succeeded)}
    dfs = (checks, snapshot.read(HEARTBEAT), snapshot.spark.range(1, numPartitions=1))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).withColumns(attempt_columns)


def detector_outage_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    times: PassTimes = PassTimes(
        defaults.FIRST_ATTEMPT, LIVE_INTERVAL, defaults.STORED_UNTIL
    ),
    outage: tuple[datetime, datetime] = defaults.STORAGE_OUTAGE,
) -> DataFrame:
    """Return the heartbeat and check counts after each attempt of a live detector whose commits fail during ``outage``.

    A simulated clock steps through ``times``, so the drill does not wait between passes.
    """
    workspace = Workspace(spark, "detector-outage").starting_from(
        data_dir, MINUTE_DELTAS, CHECKS, HEARTBEAT
    )
    attempt_count = times.count_until(times.last)
    states = []

    def clock() -> datetime | None:
        return times.time_of(len(states)) if len(states) < attempt_count else None

    def record_attempt(now: datetime, succeeded: bool) -> None:
        states.append(_detector_state(now, succeeded, workspace.store.snapshot()))

    failing_store = FailingCommitStore(
        spark, str(workspace.store.root), lambda: outage[0] <= clock() <= outage[1]
    )
    detector = start_live_detector(
        failing_store, workspace.checkpoint, timedelta(0), clock, record_attempt
    )
    try:
        while clock():
            detector.wait(0.05)
    finally:
        detector.stop()
    heartbeat = F.max("last_successful_run")
    is_stale = coalesce(
        seconds_between(heartbeat, "pass_time") > DETECTOR_STALE_AFTER_SECONDS,
        lit(True),
    )
    return (
        reduce(DataFrame.unionByName, states)
        .groupBy("pass_time", "succeeded")
        .agg(
            heartbeat.alias("last_successful_run"),
            is_stale.alias("detector_stale"),
            count("status").alias("checked_count"),
            count_if(col("status") == INSUFFICIENT).alias("insufficient_count"),
            count_if(col("status") == FLAGGED).alias("flagged_count"),
            count_if(col("first_flagged_at") == col("pass_time")).alias(
                "newly_flagged_count"
            ),
            F.max("window_start").alias("latest_minute"),
        )
    )


def _daily_totals(stage: str, snapshot: Snapshot) -> DataFrame:
    order_metrics = (
        lit(1).alias("order_count"),
        completed_amount().alias("completed_revenue"),
    )
    tables = [
        snapshot.read(LEDGER).select(
            lit("ledger"), utc_date("event_timestamp"), *order_metrics
        ),
        snapshot.read(RAW_ORDERS).select(
            lit("raw"), col("event_timestamp").cast("date"), *order_metrics
        ),
        filter_by_dimension(snapshot.read(MINUTE_DELTAS), OVERALL).select(
            lit("minutes"), utc_date("window_start"), "order_count", "completed_revenue"
        ),
    ]
    combined = reduce(DataFrame.union, tables).toDF(
        "table_name", "event_date", "orders", "revenue"
    )
    return combined.groupBy(lit(stage).alias("stage"), "table_name", "event_date").agg(
        F.sum("orders").alias("order_count"),
        money_sum("revenue").alias("completed_revenue"),
    )


def run_compaction_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    pause: datetime = defaults.OUTAGE_START,
    batch_rows: int | None = None,
) -> DataFrame:
    """Return each table's daily totals when both streams pause, after compaction, and after the streams resume."""
    workspace = Workspace(spark, "compaction").starting_from(
        data_dir, LEDGER, MINUTE_DELTAS, RAW_ORDERS
    )
    earlier_messages, remaining_messages = split_at_outage(
        read_table(spark, data_dir, MESSAGES), pause
    )
    with temporary_topic(spark) as topic:
        run_landing_and_ingest(
            topic.publish(earlier_messages, batch_rows),
            workspace.store,
            workspace.checkpoint,
        )
        before_compaction = _daily_totals("before", workspace.store.snapshot())
        compact_store(workspace.store, workspace.reports)
        after_compaction = _daily_totals("compacted", workspace.store.snapshot())
        run_landing_and_ingest(
            topic.publish(remaining_messages, batch_rows),
            workspace.store,
            workspace.checkpoint,
        )
    return before_compaction.unionByName(after_compaction).unionByName(
        _daily_totals("resumed", workspace.store.snapshot())
    )
