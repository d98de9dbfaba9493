"""Compact the small files written by streaming micro-batches into a few large files per date partition."""

from collections import Counter

from pyspark.sql import functions as F

from tillbook.operators.minutes import get_current_minutes
from tillbook.sources.reports import Report
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.tables import (
    ARCHIVE,
    LEDGER,
    MINUTE_DELTAS,
    QUARANTINE,
    RAW_ORDERS,
    UNSTORABLE,
    Table,
)

STREAMED_TABLES = (LEDGER, MINUTE_DELTAS, RAW_ORDERS, ARCHIVE, QUARANTINE, UNSTORABLE)


def _get_storage_stats(snapshot: Snapshot, table: Table) -> dict[str, int]:
    """Return a table's file count and size in bytes from Spark's file listing, without opening the files."""
    folders = list(snapshot.folders(table))
    if not folders:
        return {"files": 0, "bytes": 0}
    files = snapshot.spark.read.format("binaryFile").load(folders)
    return (
        files.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .first()
        .asDict()
    )


def _find_fragmented_days(snapshot: Snapshot, table: Table) -> set[str] | None:
    """Return the days that span multiple folders, or None (all days) if any folder is not partitioned by day."""
    folder_counts = Counter(snapshot.folders(table).values())
    return (
        None
        if None in folder_counts
        else {day for day, count in folder_counts.items() if count > 1}
    )


def compact_store(
    store: Store, reports: str, tables: tuple[Table, ...] = STREAMED_TABLES
) -> Report:
    """Compact each existing table's fragmented partitions and report file counts and sizes before and after.

    All rows are preserved, except that each minute row's deltas are summed into one with the latest update time.
    Each table is committed atomically, so an interrupted run loses no data and the next run compacts the rest.
    Streams writing to these tables must be paused during compaction and can then resume from their checkpoints.
    """
    report = Report(store.spark, reports, "compaction")
    storage_stats = {}
    for table in filter(store.snapshot().has, tables):
        with store.transaction() as txn:
            days = _find_fragmented_days(txn.base, table)
            if days is None or days:
                df = txn.base.read(table, days)
                txn.replace(
                    table,
                    get_current_minutes(df) if table is MINUTE_DELTAS else df,
                    days,
                )
        storage_stats[table.name] = {
            "before": _get_storage_stats(txn.base, table),
            "after": _get_storage_stats(txn.result(), table),
        }
    return report.finish(tables=storage_stats)
