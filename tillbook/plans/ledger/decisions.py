"""Resolve event id conflicts from operator decisions, updating the ledger and minute table in one commit.

A decision references a valid message for its event id, or no message to keep the original version. Applied decisions
are persisted, and ingestion no longer stops on those ids, regardless of what is later sent or replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.operators.decode import (
    filter_matching_mentioned_id,
    valid_orders,
    with_mentioned_ids,
)
from tillbook.operators.identity import CONTENT_COLUMNS, delivery_order
from tillbook.operators.joins import prefilter_by_batch_keys
from tillbook.operators.minutes import (
    get_current_minutes,
    aggregate_by_minute,
    negated,
    drop_empty_minutes,
)
from tillbook.plans.ledger.recording import (
    should_maintain_minutes,
    with_commit_metadata,
)
from tillbook.sources.lookup import stored_matches
from tillbook.sources.reports import Report
from tillbook.sources.scratch import cached, checkpoint_dataframe
from tillbook.sources.store import Store, Transaction, collect_partition_dates
from tillbook.sources.tables import APPLIED_DECISIONS, DECISIONS, LEDGER, MINUTE_DELTAS


def _content_struct() -> Column:
    return struct(*CONTENT_COLUMNS)


def _resolve_decisions(
    decisions: DataFrame, orders: DataFrame, ledger: DataFrame, applied: DataFrame
) -> DataFrame:
    """Add the event's ``original``, ``current`` and ``chosen`` versions to each decision, null where none exists."""
    first_delivered = min_by("sent", when(col("sent").isNotNull(), delivery_order()))
    original = coalesce(F.max("original"), F.max("current"), first_delivered)
    deliveries = orders.select(
        "event_id", "message_id", "received_at", _content_struct().alias("sent")
    )
    versions = (
        deliveries.unionByName(
            ledger.select("event_id", _content_struct().alias("current")),
            allowMissingColumns=True,
        )
        .unionByName(applied.select("event_id", "original"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(original.alias("original"), F.max("current").alias("current"))
    )
    message_versions = deliveries.groupBy("event_id", "message_id").agg(
        min_by("sent", "received_at").alias("sent")
    )
    chosen = when(col("message_id").isNull(), col("original")).otherwise(col("sent"))
    joined = decisions.join(message_versions, ["event_id", "message_id"], "left").join(
        versions, "event_id", "left"
    )
    return joined.withColumn("chosen", chosen).drop("sent")


def _get_latest_pending_decisions(choices: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest resolved decision per event id, unless it or a later one has already been applied."""
    sort_key = struct("decided_at", "decision_id")
    resolved = choices.filter(col("chosen").isNotNull())
    latest = resolved.groupBy("event_id").agg(
        max_by(struct("*"), sort_key).alias("last")
    )
    joined = latest.select("last.*").join(
        applied.select("event_id", sort_key.alias("applied")), "event_id", "left"
    )
    return joined.filter(col("applied").isNull() | (sort_key > col("applied"))).drop(
        "applied"
    )


def _apply_corrections(txn: Transaction, corrections: DataFrame) -> None:
    """Rewrite the ledger and minute table date partitions affected by a replaced or chosen version."""
    added = corrections.select("event_id", "chosen.*")
    removed = corrections.filter(col("current").isNotNull()).select(
        "event_id", "current.*"
    )
    days = collect_partition_dates(LEDGER, added.unionByName(removed))
    if not days:
        return
    unchanged = txn.base.read(LEDGER, days).join(removed, "event_id", "left_anti")
    txn.replace(LEDGER, unchanged.unionByName(added), days)
    if should_maintain_minutes(txn.base):
        deltas = with_commit_metadata(
            txn,
            aggregate_by_minute(added).unionByName(
                negated(aggregate_by_minute(removed))
            ),
        )
        minutes = get_current_minutes(
            txn.base.read(MINUTE_DELTAS, days).unionByName(deltas)
        )
        txn.replace(MINUTE_DELTAS, drop_empty_minutes(minutes), days)


def apply_decisions(
    store: Store, decisions: DataFrame, messages: DataFrame, reports: str
) -> Report:
    """Apply the latest decision per event id. The report's rows are the decisions that match no version.

    The chosen version is upserted into the ledger, and minute totals are corrected for the old and new versions.
    Reapplying a decision, or one older than that already applied, is a no-op. Ingestion must not run concurrently.
    """
    report = Report(store.spark, reports, "decisions")
    decisions = DECISIONS.conform(decisions).withColumn("event_id", lower("event_id"))
    decision_count = decisions.count()
    decided_ids = decisions.select(col("event_id").alias("mentioned_id"))
    candidate_messages = prefilter_by_batch_keys(
        with_mentioned_ids(messages), decided_ids, "mentioned_id", decision_count
    )
    matching_orders = filter_matching_mentioned_id(
        valid_orders(candidate_messages)
    ).drop("payload")
    with store.transaction() as txn, cached(matching_orders) as orders:
        applied = txn.base.read(APPLIED_DECISIONS)
        ledger = stored_matches(txn.base, LEDGER, decisions, decision_count)
        choices = checkpoint_dataframe(
            _resolve_decisions(decisions, orders, ledger, applied)
        )
        pending = checkpoint_dataframe(_get_latest_pending_decisions(choices, applied))
        needs_correction = ~col("chosen").eqNullSafe(col("current"))
        pending_count, correction_count = pending.agg(
            count("*"), count_if(needs_correction)
        ).first()
        if pending_count:
            unchanged = applied.join(pending, "event_id", "left_anti")
            txn.replace(
                APPLIED_DECISIONS,
                unchanged.unionByName(APPLIED_DECISIONS.conform(pending)),
            )
            _apply_corrections(txn, pending.filter(needs_correction))
    ignored = report.save_rows(
        choices.filter(col("chosen").isNull()).select(*DECISIONS.columns)
    )
    return report.finish(
        decided_ids=pending_count,
        corrected_events=correction_count,
        ignored_decisions=ignored.count(),
    )
