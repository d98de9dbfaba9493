"""Rebuild the minute table by backfilling from messages or compacting its deltas."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.totals import metrics
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import CONTENT_COLUMNS, get_first_deliveries
from tillbook.operators.minutes import (
    MINUTE_KEY,
    get_current_minutes,
    aggregate_by_minute,
)
from tillbook.plans.ledger.recording import with_commit_metadata
from tillbook.sources.datasets import (
    Workspace,
    find_changed_days,
    compute_day_checksums,
    read_messages,
)
from tillbook.sources.store import Store
from tillbook.sources.tables import MINUTE_DELTAS

_MERGED_DAYS_KEY = "merged_days"


def rebuild_minutes(store: Store, messages: DataFrame) -> DataFrame:
    """Overwrite the minute table from ``messages`` alone, keeping the first delivery of each event id."""
    events = get_first_deliveries(valid_orders(messages), *CONTENT_COLUMNS)
    with store.transaction() as txn:
        return txn.replace(
            MINUTE_DELTAS, with_commit_metadata(txn, aggregate_by_minute(events))
        )


def minute_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill overall, per-category and per-product minute metrics from the retained messages."""
    minutes = rebuild_minutes(
        Workspace(spark, "minute-backfill").store, read_messages(spark, data_dir)
    )
    return minutes.select(*MINUTE_KEY, *metrics())


def merge_deltas(store: Store) -> DataFrame:
    """Compact the appended deltas into one row per key and return the full table.

    Only date partitions that received deltas since the last merge are rewritten. Totals do not change.
    """
    with store.transaction() as txn:
        changed_days = find_changed_days(
            txn.base, MINUTE_DELTAS, txn.base.marks.get(_MERGED_DAYS_KEY, {})
        )
        txn.replace(
            MINUTE_DELTAS,
            get_current_minutes(txn.base.read(MINUTE_DELTAS, changed_days)),
            changed_days,
        )
        txn.marks[_MERGED_DAYS_KEY] = compute_day_checksums(txn.result(), MINUTE_DELTAS)
    return txn.result().read(MINUTE_DELTAS)


def minute_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each minute key, with the average and rate derived from the cumulative sums."""
    workspace = Workspace(spark, "delta-merge").starting_from(data_dir, MINUTE_DELTAS)
    return merge_deltas(workspace.store).select(*MINUTE_KEY, *metrics(), "updated_at")
