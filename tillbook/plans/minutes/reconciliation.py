"""Reconcile the minute table with the ledger, check its internal consistency, and repair it.

The expected totals are deliberately computed independently of the ingestion's aggregation logic,
so that a bug in one is not masked by the other.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.clock import utc_date
from tillbook.functions.totals import MONEY_TYPE, TOTAL_TYPES, money_sum, coalesce_zero
from tillbook.operators.minutes import CATEGORY, MINUTE_KEY, OVERALL, PRODUCT
from tillbook.sources.datasets import (
    Workspace,
    open_tables,
    read_table,
    recorded_events,
)
from tillbook.sources.reports import Report
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.tables import ARCHIVE, LEDGER, MINUTE_DELTAS

# Maps each compared measure to its minute table column and the SQL expression for one event's contribution.
_MEASURES = {
    "orders": ("order_count", "1"),
    "completed": ("completed_order_count", "IF(status = 'completed', 1, 0)"),
    "revenue": ("completed_revenue", "IF(status = 'completed', total_amount, 0)"),
    "failed": ("failed_order_count", "IF(status = 'failed', 1, 0)"),
}
_SIDE_TYPES = {
    f"{side}_{measure}": TOTAL_TYPES[column]
    for measure, (column, _) in _MEASURES.items()
    for side in ("expected", "stored")
}
_REPAIR_COUNT_COLUMNS = {
    "missing": "inserted_rows",
    "different": "updated_rows",
    "unexpected": "deleted_rows",
}
_GAP_COLUMNS = {
    "order_count": "order_gap",
    "completed_order_count": "completed_gap",
    "completed_revenue": "revenue_gap",
    "failed_order_count": "failed_gap",
}


def compare_minutes(events: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return expected and stored totals for every minute key in either input. ``problem`` is null if they match.

    Both sides are summed in the same aggregation, which needs one shuffle and no join.
    """
    expected = events.selectExpr(
        "timestamp_seconds(floor(CAST(event_timestamp AS bigint) / 60) * 60) AS window_start",
        "stack(3, 'all', '', 'category', category, 'product', product) AS (dimension, dimension_value)",
        *(f"{expr} AS expected_{measure}" for measure, (_, expr) in _MEASURES.items()),
    )
    stored = deltas.withColumnsRenamed(
        {column: f"stored_{name}" for name, (column, _) in _MEASURES.items()}
    )

    def measures_struct(side: str) -> Column:
        return struct(
            *(col(f"{side}_{measure}").alias(measure) for measure in _MEASURES)
        )

    mismatch_type = (
        when(col("stored_orders").isNull(), "missing")
        .when(col("expected_orders").isNull(), "unexpected")
        .when(measures_struct("expected") != measures_struct("stored"), "different")
    )
    return (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*MINUTE_KEY)
        .agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in _SIDE_TYPES.items()
            ),
            F.max("batch_id").alias("batch_id"),
            F.max("updated_at").alias("updated_at"),
        )
        .withColumn("problem", mismatch_type)
    )


def find_mismatches(events: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the minute keys whose stored totals do not match the events."""
    mismatches = compare_minutes(events, deltas).filter(col("problem").isNotNull())
    return mismatches.select(*MINUTE_KEY, "problem", *_SIDE_TYPES)


def reconcile(snapshot: Snapshot, reports_dir: str) -> Report:
    """Write a report of all mismatched keys. It passes only if there are none and no event is double-counted.

    An event that is redelivered after being archived re-enters the ledger and is counted twice in its minute.
    """
    report = Report(snapshot.spark, reports_dir, "reconciliation")
    mismatch_count = report.save_rows(
        find_mismatches(recorded_events(snapshot), snapshot.read(MINUTE_DELTAS))
    ).count()
    duplicate_count = (
        snapshot.read(LEDGER)
        .join(snapshot.read(ARCHIVE), "event_id", "left_semi")
        .count()
    )
    return report.finish(
        passed=not mismatch_count and not duplicate_count,
        mismatching_keys=mismatch_count,
        ids_also_in_archive=duplicate_count,
    )


def repair_minutes(store: Store) -> DataFrame:
    """Rewrite the minute table to match the ledger and summarize the changes per date and dimension.

    Matching rows keep their update timestamp. The new table is reconciled before it is committed.
    """
    is_match = col("problem").isNull()
    with store.transaction() as txn:
        events = recorded_events(txn.base)
        comparison = checkpoint_dataframe(
            compare_minutes(events, txn.base.read(MINUTE_DELTAS))
        )
        repaired = comparison.filter(col("expected_orders").isNotNull()).select(
            *MINUTE_KEY,
            *(
                col(f"expected_{measure}").alias(column)
                for measure, (column, _) in _MEASURES.items()
            ),
            when(is_match, col("batch_id"))
            .otherwise(txn.base.version + 1)
            .alias("batch_id"),
            when(is_match, col("updated_at"))
            .otherwise(datetime.now(timezone.utc))
            .alias("updated_at"),
        )
        if find_mismatches(events, txn.replace(MINUTE_DELTAS, repaired)).count():
            raise RuntimeError(
                "the repaired minute table does not reconcile and was not committed"
            )
    return comparison.groupBy(
        utc_date("window_start").alias("event_date"), "dimension"
    ).agg(
        *(
            count_if(col("problem") == problem).alias(name)
            for problem, name in _REPAIR_COUNT_COLUMNS.items()
        ),
        count_if(is_match).alias("kept_rows"),
        (
            coalesce_zero(F.sum("expected_orders"))
            - coalesce_zero(F.sum("stored_orders"))
        ).alias("order_change"),
        (money_sum("expected_revenue") - money_sum("stored_revenue"))
        .cast(MONEY_TYPE)
        .alias("revenue_change"),
    )


def find_inconsistent_minutes(deltas: DataFrame) -> DataFrame:
    """Return minutes whose category or product rows do not sum to the overall row, with the differences."""

    def dimension_sum(column: str, dimension: str) -> Column:
        return coalesce_zero(
            F.sum(when(col("dimension") == dimension, col(column))), TOTAL_TYPES[column]
        )

    def diff_from_overall(dimension: str) -> Column:
        differences = (
            (dimension_sum(column, dimension) - dimension_sum(column, OVERALL))
            .cast(TOTAL_TYPES[column])
            .alias(alias)
            for column, alias in _GAP_COLUMNS.items()
        )
        return struct(lit(dimension).alias("dimension"), *differences)

    return (
        deltas.groupBy("window_start")
        .agg(
            array(diff_from_overall(CATEGORY), diff_from_overall(PRODUCT)).alias("gaps")
        )
        .select("window_start", inline("gaps"))
        .filter(greatest(*map(F.abs, _GAP_COLUMNS.values())) > 0)
    )


def minute_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every minute row that is missing, unexpected or different when recomputed from the ledger."""
    snapshot = open_tables(spark, data_dir, LEDGER, MINUTE_DELTAS, optional=[ARCHIVE])
    return reconcile(snapshot, Workspace(spark, "reconciliation").reports).rows


def minute_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the minute table from the ledger and return the insert, update and delete counts."""
    return repair_minutes(
        Workspace(spark, "repair").starting_from(data_dir, LEDGER, MINUTE_DELTAS).store
    )


def dimension_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that minute totals agree across dimensions. This is cheaper than reconciling and needs no ledger."""
    return find_inconsistent_minutes(read_table(spark, data_dir, MINUTE_DELTAS))
