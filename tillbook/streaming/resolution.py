"""Apply operator decisions to resolve payload conflicts and resume a stopped ingest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.totals import TOTALS
from tillbook.operators.minutes import (
    MINUTE_KEY,
    get_current_minutes,
    drop_empty_minutes,
)
from tillbook.plans.ledger.decisions import apply_decisions
from tillbook.sources.datasets import Workspace, read_table, replayed_messages
from tillbook.sources.reports import Report
from tillbook.sources.store import Store
from tillbook.sources.tables import DECISIONS, LEDGER, MINUTE_DELTAS
from tillbook.sources.topic import Topic
from tillbook.streaming.ingest import PayloadConflictError, drain_topic, start_ingest

log = logging.getLogger(__name__)


def resolve_and_resume(
    decisions: DataFrame, topic: Topic, store: Store, checkpoint: str, reports_dir: str
) -> Report:
    """Apply ``decisions``, then drain the topic from the stopped ingest's checkpoint.

    An unresolved conflict raises ``PayloadConflictError``. Earlier commits are not rolled back.
    """
    report = apply_decisions(store, decisions, topic.read(), reports_dir)
    start_ingest(topic.read_stream(), store, checkpoint).wait()
    return report


def conflict_resolution(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Run the ingest until it stops, apply the stored decisions, resume, and return the minute totals."""
    workspace = Workspace(spark, "resolution").starting_from(
        data_dir, LEDGER, MINUTE_DELTAS
    )
    with replayed_messages(spark, data_dir, batch_rows) as topic:
        drain_topic(topic, workspace.store, workspace.checkpoint)
        try:
            resolve_and_resume(
                read_table(spark, data_dir, DECISIONS),
                topic,
                workspace.store,
                workspace.checkpoint,
                workspace.reports,
            )
        except PayloadConflictError as exc:
            log.warning("%s", exc)
    return drop_empty_minutes(
        get_current_minutes(workspace.store.snapshot().read(MINUTE_DELTAS))
    ).select(*MINUTE_KEY, *TOTALS)
