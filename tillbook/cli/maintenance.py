"""Commands for store setup and maintenance."""

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from tillbook.cli.common import (
    TOPIC_OPTIONS,
    CommandGroup,
    print_report,
    print_rows,
    build_topic,
)
from tillbook.plans import defaults
from tillbook.plans.ledger.backlog import append_backlog
from tillbook.plans.ledger.compaction import STREAMED_TABLES, compact_store
from tillbook.plans.ledger.raw_backfill import backfill_from_raw
from tillbook.plans.ledger.retention import archive_old_events
from tillbook.plans.minutes.export import export_daily_metrics
from tillbook.plans.minutes.rebuild import merge_deltas, rebuild_minutes
from tillbook.plans.minutes.reconciliation import repair_minutes
from tillbook.sources.datasets import open_tables, read_table
from tillbook.sources.store import Store
from tillbook.sources.tables import INPUT_TABLES, MESSAGES, MINUTE_DELTAS
from tillbook.streaming.finalization import COUNTED_IDS, FINAL_MINUTES, LATE_EVENTS
from tillbook.streaming.probe_latency import PROBE_UPDATES
from tillbook.streaming.trailing_hour import refresh_trailing_hours

command = CommandGroup()


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store or raise if it is missing, so a mistyped path cannot create an empty store and report success."""
    store = Store(spark, args.store)
    if not store.snapshot().version:
        raise FileNotFoundError(f"{args.store} is not a store")
    return store


@command("tables", "store")
def adopt(spark, args):
    """register existing tables that are missing from a store, without copying data"""
    store = Store(spark, args.store).adopt(
        open_tables(spark, args.tables, optional=INPUT_TABLES), *INPUT_TABLES
    )
    print(json.dumps(sorted(store.snapshot().tables)))


@command(*TOPIC_OPTIONS, "store")
def capture(spark, args):
    """snapshot a topic's retained messages into a store for message-level queries"""
    with Store(spark, args.store).transaction() as txn:
        txn.replace(MESSAGES, build_topic(spark, args).read())


@command(*TOPIC_OPTIONS, "store", "reports")
def catch_up(spark, args):
    """ingest all of a topic's retained messages in a single batch"""
    return print_report(
        append_backlog(
            Store(spark, args.store), build_topic(spark, args).read(), args.reports
        )
    )


@command("store", "reports")
def backfill(spark, args):
    """backfill valid raw orders that are missing from the ledger"""
    store = _open_existing_store(spark, args)
    return print_report(
        backfill_from_raw(
            store,
            args.reports,
            defaults.LOCAL_TIMESTAMPS_UNTIL,
            defaults.SHOP_UTC_OFFSET,
        )
    )


@command("store", "reports")
def compact(spark, args):
    """compact the small files written by streaming jobs without changing the data"""
    tables = (*STREAMED_TABLES, COUNTED_IDS, FINAL_MINUTES, LATE_EVENTS, PROBE_UPDATES)
    return print_report(
        compact_store(_open_existing_store(spark, args), args.reports, tables)
    )


@command("store")
def merge(spark, args):
    """aggregate appended minute deltas into one row per key"""
    merge_deltas(_open_existing_store(spark, args))


@command("store")
def refresh_hours(spark, args):
    """refresh each category's one-hour sliding windows from the minute table"""
    refresh_trailing_hours(_open_existing_store(spark, args))


@command("store")
def repair(spark, args):
    """repair the minute table to match the ledger"""
    print_rows(
        repair_minutes(_open_existing_store(spark, args)).orderBy(
            "event_date", "dimension"
        )
    )


@command(*TOPIC_OPTIONS, "store")
def rebuild(spark, args):
    """rebuild and overwrite the minute table using only a topic's retained messages"""
    rebuild_minutes(Store(spark, args.store), build_topic(spark, args).read())


@command(*TOPIC_OPTIONS, "store", "cutoff")
def archive(spark, args):
    """archive old ledger events that can no longer be replayed from the topic"""
    archived_df = archive_old_events(
        _open_existing_store(spark, args), build_topic(spark, args).read(), args.cutoff
    )
    print_rows(archived_df.orderBy("event_date"))


@command("tables", "output", "date")
def export(spark, args):
    """export daily metrics as Parquet, partitioned by business date"""
    deltas_df = read_table(spark, args.tables, MINUTE_DELTAS)
    export_daily_metrics(deltas_df, args.output, defaults.SHOP_UTC_OFFSET, args.date)


@command("store")
def folders(spark, args):
    """list each table's current data directories"""
    print(json.dumps(_open_existing_store(spark, args).snapshot().tables, indent=2))
