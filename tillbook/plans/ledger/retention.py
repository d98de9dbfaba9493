"""Ledger retention: archive old events to bound the ledger's size.

Every live batch is deduplicated against an index of all ledger ids, so scan cost grows with the ledger. An old
event can be archived only once the topic can no longer redeliver its id, or a replay would double-count it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.functions.clock import utc_date
from tillbook.functions.totals import completed_amount, money_sum
from tillbook.operators.decode import valid_orders
from tillbook.plans import defaults
from tillbook.sources.datasets import Workspace, read_messages
from tillbook.sources.store import Store
from tillbook.sources.tables import ARCHIVE, LEDGER


def archive_old_events(
    store: Store, retained_messages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Atomically archive events before ``cutoff`` whose ids appear in no valid retained message.

    Returns counts of recent, protected (still replayable) and archived events per event date.
    """
    is_recent = col("event_timestamp") >= cutoff
    replayable_ids = valid_orders(retained_messages).select("event_id").distinct()
    with store.transaction() as txn:
        ledger = txn.base.read(LEDGER)
        expired = ledger.filter(~is_recent)
        protected = expired.join(replayable_ids, "event_id", "left_semi")
        retained_events = txn.replace(
            LEDGER, ledger.filter(is_recent).unionByName(protected)
        )
        archived_events = txn.append(
            ARCHIVE,
            expired.join(retained_events.filter(~is_recent), "event_id", "left_anti"),
        )
    is_archived = col("moved")
    return (
        retained_events.withColumn("moved", lit(False))
        .unionByName(archived_events.withColumn("moved", lit(True)))
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            count_if(is_recent).alias("recent_count"),
            count_if(~is_recent & ~is_archived).alias("protected_count"),
            count_if(is_archived).alias("archived_count"),
            money_sum(when(is_archived, completed_amount())).alias("archived_revenue"),
        )
    )


def ledger_retention(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = defaults.RETENTION_CUTOFF
) -> DataFrame:
    """Archive the ledger up to ``cutoff`` and summarize retained and archived events per event date."""
    workspace = Workspace(spark, "retention").starting_from(data_dir, LEDGER)
    return archive_old_events(workspace.store, read_messages(spark, data_dir), cutoff)
