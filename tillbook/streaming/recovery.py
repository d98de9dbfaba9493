"""Crash recovery drills: stop the streams, queue a backlog, restart, and verify the stored results."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from tillbook.functions.amounts import AMOUNT_TYPE
from tillbook.functions.totals import (
    completed_amount,
    event_totals,
    money_sum,
    coalesce_zero,
)
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import get_first_deliveries
from tillbook.operators.minutes import (
    get_current_minutes,
    aggregate_by_minute,
    negated,
    drop_empty_minutes,
)
from tillbook.sources.datasets import Workspace
from tillbook.sources.lookup import stored_matches
from tillbook.sources.reports import Report, collect_scalars
from tillbook.sources.scratch import cached
from tillbook.sources.store import Snapshot, read_paths
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS, RAW_ORDERS, Table
from tillbook.sources.topic import small_input_splits, temporary_topic
from tillbook.streaming.end_to_end import run_landing_and_ingest
from tillbook.streaming.ingest import drain_topic, get_stopping_conflict


class InjectedCrash(RuntimeError):
    """Simulates a stream failure after a batch is written but before it is committed to the checkpoint."""


def _read_appended_rows(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    return read_paths(
        after.spark,
        table,
        sorted(after.folders(table).keys() - before.folders(table).keys()),
    )


def _find_delta_mismatches(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the minute keys whose appended deltas do not match the events appended to the ledger."""
    negated_ledger_totals = negated(
        aggregate_by_minute(_read_appended_rows(LEDGER, before, after))
    )
    deltas = _read_appended_rows(MINUTE_DELTAS, before, after).unionByName(
        negated_ledger_totals, allowMissingColumns=True
    )
    return drop_empty_minutes(get_current_minutes(deltas))


def run_recovery_drill(
    workspace: Workspace,
    pre_crash_messages: DataFrame,
    backlog: DataFrame,
    batch_rows: int | None = None,
) -> Report:
    """Ingest ``pre_crash_messages``, publish ``backlog`` while the stream is down, and restart it.

    Passes if the restart reads only the backlog and preserves existing data, the ledger grows by the count and
    completed revenue of the backlog's distinct new events, and the minute deltas exactly match the appended events.
    """
    report = Report(workspace.spark, workspace.reports, "recovery")
    totals = struct(*event_totals())
    with temporary_topic(workspace.spark) as topic, small_input_splits(workspace.spark):
        initial_outcomes = drain_topic(
            topic.publish(pre_crash_messages, batch_rows),
            workspace.store,
            workspace.checkpoint,
        )
        crash_snapshot = workspace.store.snapshot()
        restart_outcomes = drain_topic(
            topic.publish(backlog, batch_rows), workspace.store, workspace.checkpoint
        )
        final_snapshot = workspace.store.snapshot()
        conflict = get_stopping_conflict(restart_outcomes)
        pre_conflict_messages = topic.read_latest().filter(
            col("received_at") < conflict.stopped_at if conflict else lit(True)
        )
        with cached(
            valid_orders(pre_conflict_messages)
            .select("event_id", "status", "total_amount")
            .distinct()
        ) as sent_events:
            expected_events = sent_events.join(
                stored_matches(
                    crash_snapshot, LEDGER, sent_events, sent_events.count()
                ),
                "event_id",
                "left_anti",
            )
            expected_totals, recovered_totals, mismatch_count = collect_scalars(
                expected_events.select(totals),
                _read_appended_rows(LEDGER, crash_snapshot, final_snapshot).select(
                    totals
                ),
                _find_delta_mismatches(crash_snapshot, final_snapshot).select(
                    count("*")
                ),
            )
    completed_batch_ids = {
        outcome.batch_id for outcome in initial_outcomes if not outcome.conflict
    }
    resumed = not any(
        outcome.batch_id in completed_batch_ids for outcome in restart_outcomes
    )
    data_preserved = all(
        folders.keys() <= final_snapshot.tables[name].keys()
        for name, folders in crash_snapshot.tables.items()
    )
    return report.finish(
        passed=resumed
        and data_preserved
        and recovered_totals == expected_totals
        and not mismatch_count,
        resumed_from_checkpoint=resumed,
        messages_after_restart=sum(outcome.messages for outcome in restart_outcomes),
        expected=expected_totals.asDict(),
        recovered=recovered_totals.asDict(),
        mismatching_minute_keys=mismatch_count,
        stopped_by=conflict and str(conflict),
    )


def _completed_revenue() -> Column:
    return coalesce_zero(completed_amount(), AMOUNT_TYPE)


def _reconcile_sent_events(sent_events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Reconcile each sent event against the ledger and raw tables. ``sent_events`` should be cached."""
    ledger, raw = (
        stored_matches(snapshot, table, sent_events, sent_events.count())
        for table in (LEDGER, RAW_ORDERS)
    )
    ledger_stats = ledger.groupBy("event_id").agg(
        count("*"), F.max(_completed_revenue())
    )
    joined_df = (
        sent_events.select("event_id", _completed_revenue().alias("expected_revenue"))
        .join(
            ledger_stats.toDF("event_id", "ledger_rows", "ledger_revenue"),
            "event_id",
            "left",
        )
        .join(
            raw.groupBy("event_id").agg(count("*").alias("raw_rows")),
            "event_id",
            "left",
        )
        .fillna(0, ["ledger_rows", "raw_rows"])
    )
    is_recovered = expr(
        "ledger_rows = 1 AND raw_rows = 1 AND ledger_revenue <=> expected_revenue"
    )
    columns = (
        "event_id",
        "expected_revenue",
        "ledger_rows",
        "raw_rows",
        "ledger_revenue",
    )
    return joined_df.select(*columns, is_recovered.alias("recovered"))


def run_two_path_recovery_drill(
    workspace: Workspace,
    pre_crash_messages: DataFrame,
    backlog: DataFrame,
    batch_rows: int | None = None,
) -> Report:
    """Land and ingest ``pre_crash_messages``, publish ``backlog`` while both streams are down, and restart them.

    The landing stream crashes between writing and checkpointing its last batch, the worst case. The report has one row
    per valid backlog event, and passes only if each appears exactly once in both tables, with the expected revenue.
    """
    report = Report(workspace.spark, workspace.reports, "two_path_recovery")
    landed_batch_ids = []
    with temporary_topic(workspace.spark) as topic, small_input_splits(workspace.spark):
        crash_batch_id = len(topic.publish(pre_crash_messages, batch_rows).slices()) - 1

        def inject_crash(batch_id: int) -> None:
            if batch_id == crash_batch_id:
                raise InjectedCrash(f"after batch {batch_id}")

        with suppress(InjectedCrash):
            run_landing_and_ingest(
                topic, workspace.store, workspace.checkpoint, inject_crash
            )
        restart_outcomes = run_landing_and_ingest(
            topic.publish(backlog, batch_rows),
            workspace.store,
            workspace.checkpoint,
            landed_batch_ids.append,
        )
        with cached(
            get_first_deliveries(
                valid_orders(topic.read_latest()), "status", "total_amount"
            )
        ) as sent_events:
            reconciled_events = report.save_rows(
                _reconcile_sent_events(sent_events, workspace.store.snapshot())
            )
    summary = reconciled_events.agg(
        count("*").alias("backlog_events"),
        count_if("recovered").alias("recovered_events"),
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("ledger_rows", "raw_rows")
        ),
        *(
            money_sum(name).alias(name)
            for name in ("expected_revenue", "ledger_revenue")
        ),
    ).first()
    conflict = get_stopping_conflict(restart_outcomes)
    resumed = landed_batch_ids[0] == crash_batch_id
    return report.finish(
        passed=resumed and summary.recovered_events == summary.backlog_events,
        landing_repeated_its_crashed_batch=resumed,
        ingest_resumed_at_batch=restart_outcomes[0].batch_id,
        **summary.asDict(),
        stopped_by=conflict and str(conflict),
    )
