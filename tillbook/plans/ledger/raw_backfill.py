"""Backfill the analytics tables with orders that have expired from the topic and exist only in the raw table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tillbook.functions.order_rules import rejection
from tillbook.operators.decode import is_valid
from tillbook.operators.raw_orders import with_utc_timestamps
from tillbook.plans import defaults
from tillbook.plans.ledger.recording import record_events
from tillbook.sources.datasets import Workspace, recorded_events
from tillbook.sources.reports import Report
from tillbook.sources.scratch import cached
from tillbook.sources.store import Store
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS, RAW_ORDERS


def backfill_from_raw(
    store: Store, reports: str, local_until: datetime, utc_offset: timedelta
) -> Report:
    """Append valid raw orders that have not been recorded yet and return them as the report's rows.

    Timestamps before ``local_until`` are in local time, ``utc_offset`` ahead of UTC; later ones are already UTC.
    """
    report = Report(store.spark, reports, "raw_backfill")
    with store.transaction() as txn:
        missing_orders = txn.base.read(RAW_ORDERS).join(
            recorded_events(txn.base), "event_id", "left_anti"
        )
        with cached(
            missing_orders.select(*LEDGER.columns, rejection().alias("rejection"))
        ) as candidates:
            accepted_count, rejected_count = candidates.agg(
                count_if(is_valid()), count("rejection")
            ).first()
            report.rows = record_events(
                txn,
                with_utc_timestamps(
                    candidates.filter(is_valid()), local_until, utc_offset
                ),
            )
    return report.finish(
        accepted_events=accepted_count, rejected_candidates=rejected_count
    )


def raw_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    local_until: datetime = defaults.LOCAL_TIMESTAMPS_UNTIL,
    utc_offset: timedelta = defaults.SHOP_UTC_OFFSET,
) -> DataFrame:
    """Return the events backfilled from raw orders into the ledger and minute table, with UTC timestamps."""
    workspace = Workspace(spark, "raw-backfill").starting_from(
        data_dir, RAW_ORDERS, LEDGER, MINUTE_DELTAS
    )
    return backfill_from_raw(
        workspace.store, workspace.reports, local_until, utc_offset
    ).rows
