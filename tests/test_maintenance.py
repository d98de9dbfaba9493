"""Tests for batch write jobs, covering the resulting store state and idempotency."""

import json
from datetime import date, datetime

import pytest

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    append,
    make_delta,
    event,
    event_id,
    make_dataframe,
    messages,
    order,
    records,
    values,
)
from tillbook.operators.minutes import get_current_minutes
from tillbook.plans.audit.arrival import verify_runs
from tillbook.plans.audit.latency import report_latency
from tillbook.plans.ledger.backlog import append_backlog
from tillbook.plans.ledger.compaction import compact_store
from tillbook.plans.ledger.raw_backfill import backfill_from_raw
from tillbook.plans.ledger.recording import record_events
from tillbook.plans.ledger.retention import archive_old_events
from tillbook.plans.minutes.export import export_daily_metrics
from tillbook.plans.minutes.rebuild import merge_deltas, rebuild_minutes
from tillbook.plans.minutes.reconciliation import reconcile, repair_minutes
from tillbook.sources.tables import (
    ARCHIVE,
    LEDGER,
    MESSAGES,
    MINUTE_DELTAS,
    PROBE_SENDS,
    PROBE_SIGHTINGS,
    RAW_ORDERS,
)
from tillbook.streaming.drills import InjectedCommitError, FailingCommitStore

SHOP_UTC_OFFSET = 5.5 * ONE_HOUR
LOCAL_UNTIL = datetime(2026, 3, 5)


def commit_events(store, *events):
    with store.transaction() as txn:
        record_events(txn, make_dataframe(store.spark, LEDGER, events))


def test_append_backlog_withholds_conflicting_ids_and_is_idempotent(
    spark, store, reports
):
    commit_events(store, event(1))
    orders = [
        order(1, status="failed"),
        order(2),
        order(2),
        order(2, quantity=0),
        order(3),
        order(3, status="failed"),
    ]
    backlog_df = make_dataframe(spark, MESSAGES, messages(*orders))
    first = append_backlog(store, backlog_df, reports)
    second = append_backlog(store, backlog_df, reports)
    assert (first.summary["accepted_events"], first.summary["withheld_ids"]) == (1, 1)
    assert (second.summary["accepted_events"], second.summary["withheld_ids"]) == (0, 1)
    assert values(store.snapshot().read(LEDGER), "event_id") == [
        event_id(1),
        event_id(2),
    ]
    assert reconcile(store.snapshot(), reports).passed


def test_raw_backfill_converts_local_times_to_utc_and_is_idempotent(store, reports):
    commit_events(store, event(1))
    timestamps = [LOCAL_UNTIL, LOCAL_UNTIL - ONE_SECOND, LOCAL_UNTIL, None]
    append(
        store,
        RAW_ORDERS,
        [
            event(number, event_timestamp=ts)
            for number, ts in enumerate(timestamps, start=1)
        ],
    )
    report = backfill_from_raw(store, reports, LOCAL_UNTIL, SHOP_UTC_OFFSET)
    midnight = NOON - 10.5 * ONE_DAY
    assert values(report.rows, "event_timestamp") == [
        midnight - ONE_SECOND - SHOP_UTC_OFFSET,
        midnight,
    ]
    assert report.summary["rejected_candidates"] == 1
    assert (
        backfill_from_raw(store, reports, LOCAL_UNTIL, SHOP_UTC_OFFSET).summary[
            "accepted_events"
        ]
        == 0
    )
    assert reconcile(store.snapshot(), reports).passed


def test_retention_archives_events_without_loss_or_duplication(spark, store, reports):
    commit_events(
        store,
        event(1, NOON - ONE_DAY),
        event(2, NOON - ONE_DAY),
        event(3, NOON - ONE_DAY),
        event(4, NOON),
    )
    append(store, RAW_ORDERS, [event(1, datetime(2026, 3, 14, 12))])
    retained_df = make_dataframe(
        spark,
        MESSAGES,
        messages(order(1, quantity=0), order(2, event_id=event_id(2).upper())),
    )
    for expected_count in (2, 0):
        assert (
            sum(values(archive_old_events(store, retained_df, NOON), "archived_count"))
            == expected_count
        )
        assert values(store.snapshot().read(LEDGER), "event_id") == [
            event_id(2),
            event_id(4),
        ]
        assert values(store.snapshot().read(ARCHIVE), "event_id") == [
            event_id(1),
            event_id(3),
        ]
    assert reconcile(store.snapshot(), reports).passed
    assert (
        backfill_from_raw(store, reports, LOCAL_UNTIL, SHOP_UTC_OFFSET).summary[
            "accepted_events"
        ]
        == 0
    )


def test_reconciliation_fails_when_archived_id_is_reingested(spark, store, reports):
    commit_events(store, event(1))
    archive_old_events(store, MESSAGES.empty(spark), NOON + ONE_DAY)
    commit_events(store, event(1))
    summary = reconcile(store.snapshot(), reports).summary
    assert (
        summary["result"],
        summary["mismatching_keys"],
        summary["ids_also_in_archive"],
    ) == ("failed", 0, 1)


def test_compaction_leaves_one_file_per_day_and_preserves_data_when_interrupted(
    spark, store, reports
):
    def collect_table_rows():
        snapshot = store.snapshot()
        return [
            values(df, *df.columns)
            for df in (
                snapshot.read(LEDGER),
                get_current_minutes(snapshot.read(MINUTE_DELTAS)),
            )
        ]

    for number, days_back in enumerate([0, 0, 0, 1]):
        commit_events(store, event(number, NOON - days_back * ONE_DAY))
    rows_before = collect_table_rows()
    unchanged_files = store.snapshot().read(LEDGER, {"2026-03-14"}).inputFiles()
    with pytest.raises(InjectedCommitError):
        compact_store(
            FailingCommitStore(spark, str(store.root), iter([False, True]).__next__),
            reports,
        )
    assert collect_table_rows() == rows_before

    table_stats = compact_store(store, reports).summary["tables"]
    file_counts = {
        name: (stats["before"]["files"], stats["after"]["files"])
        for name, stats in table_stats.items()
    }
    assert file_counts == {LEDGER.name: (2, 2), MINUTE_DELTAS.name: (4, 2)}
    assert (
        collect_table_rows(),
        store.snapshot().read(LEDGER, {"2026-03-14"}).inputFiles(),
    ) == (rows_before, unchanged_files)


def test_rebuild_minutes_overwrites_table(spark, store):
    messages_df = make_dataframe(
        spark, MESSAGES, messages(order(1), order(1, status="failed"))
    )
    for _ in range(2):
        rebuild_minutes(store, messages_df)
    assert (
        values(store.snapshot().read(MINUTE_DELTAS), "order_count", "completed_revenue")
        == [(1, 200)] * 3
    )


def test_merge_deltas_rewrites_only_partitions_with_new_deltas(store):
    append(
        store,
        MINUTE_DELTAS,
        [make_delta(NOON, 1, 1, 10, 0)] * 2 + [make_delta(NOON - ONE_DAY, 1, 0, 0, 1)],
    )
    merge_deltas(store)
    folders_before = store.snapshot().folders(MINUTE_DELTAS)
    append(
        store,
        MINUTE_DELTAS,
        [make_delta(NOON, 1, 1, 40, 0, updated_at=NOON + ONE_HOUR)],
    )
    for _ in range(2):
        merged = values(
            merge_deltas(store), "order_count", "completed_revenue", "updated_at"
        )
        assert merged == [(1, 0, NOON - ONE_DAY + ONE_MINUTE), (3, 60, NOON + ONE_HOUR)]
    assert [
        folders_before[folder]
        for folder in store.snapshot().folders(MINUTE_DELTAS)
        if folder in folders_before
    ] == ["2026-03-14"]


def test_reconciliation_reports_mismatches_and_repair_fixes_only_those(store, reports):
    append(store, LEDGER, [event(1)])
    correct_delta = make_delta(NOON, 1, 1, 200, 0)
    wrong_revenue_delta = make_delta(
        NOON, 1, 1, "200.01", 0, dimension="category", dimension_value="Kitchen"
    )
    wrong_key_delta = make_delta(
        NOON, 1, 1, 200, 0, dimension="product", dimension_value="kettle"
    )
    append(store, MINUTE_DELTAS, [correct_delta, wrong_revenue_delta, wrong_key_delta])

    report = reconcile(store.snapshot(), reports)
    assert (
        json.loads((report.folder / "summary.json").read_text())["result"] == "failed"
    )
    expected_mismatches = [
        ("Kettle", "missing"),
        ("Kitchen", "different"),
        ("kettle", "unexpected"),
    ]
    assert values(report.rows, "dimension_value", "problem") == expected_mismatches

    repair_minutes(store)
    assert reconcile(store.snapshot(), reports).passed
    unchanged_rows = [
        row
        for row in records(store.snapshot().read(MINUTE_DELTAS))
        if row["updated_at"] == NOON + ONE_MINUTE
    ]
    assert unchanged_rows == [correct_delta]


def test_export_round_trips_and_overwrites_only_requested_dates(spark, tmp_path):
    names = ["", " ", 'say "hi", twice', "two\r\nlines", "\\N", "null"]
    amount = "9999999999999999999.99"

    def export(orders, dates=()):
        last_minutes = [
            NOON + day * ONE_DAY + 6.5 * ONE_HOUR - ONE_MINUTE for day in range(3)
        ]
        rows = [
            make_delta(minute, orders, 1, amount, 0, dimension_value=name)
            for minute in last_minutes
            for name in names
        ]
        export_daily_metrics(
            make_dataframe(spark, MINUTE_DELTAS, rows),
            str(tmp_path),
            SHOP_UTC_OFFSET,
            dates,
        )
        return {
            file.parent.name[-10:]: str(file)
            for file in tmp_path.glob("business_date=*/*.parquet")
        }

    first = export(orders=1)
    second = export(orders=2, dates=[date(2026, 3, 16)])
    assert sorted(second) == ["2026-03-15", "2026-03-16", "2026-03-17"]
    assert [day for day in first if first[day] != second[day]] == ["2026-03-16"]
    rows = records(spark.read.parquet(second["2026-03-16"]))
    assert sorted(row["dimension_value"] for row in rows) == sorted(names)
    metrics = {
        (row["order_count"], str(row["completed_revenue"]), row["revenue_change"])
        for row in rows
    }
    assert metrics == {(2, amount, 0)}
    assert (
        values(
            spark.read.parquet(str(tmp_path)).groupBy("business_date").count(), "count"
        )
        == [len(names)] * 3
    )


def test_latency_report_fails_runs_with_missing_events(spark, reports):
    sends_df = make_dataframe(
        spark,
        PROBE_SENDS,
        [{"run_id": run_id, "event_id": "a", "sent_at": NOON} for run_id in (1, 2)],
    )
    observations_df = make_dataframe(
        spark,
        PROBE_SIGHTINGS,
        [{"run_id": 1, "event_id": "A", "observed_at": NOON + ONE_SECOND}],
    )
    report = report_latency(sends_df, observations_df, reports)
    assert values(report.rows, "run_id", "result", "p95_seconds") == [
        (1, "passed", 1.0),
        (2, "failed", None),
    ]
    assert (report.passed, report.summary["failed_runs"]) == (False, 1)


def test_verify_runs_requires_all_events_in_ledger_and_raw_with_matching_amounts(
    spark, store, reports
):
    def run_verification(*sent_orders):
        sends_df = make_dataframe(
            spark,
            PROBE_SENDS,
            [
                {**sent_order, "run_id": 1, "sent_at": NOON}
                for sent_order in sent_orders
            ],
        )
        summary = verify_runs(sends_df, store.snapshot(), reports).summary
        return summary["result"], summary["missing_events"], summary["failed_runs"]

    commit_events(store, event(1), event(2))
    append(store, RAW_ORDERS, [order(1)])
    assert run_verification(order(1), order(1, event_id=event_id(1).upper())) == (
        "passed",
        0,
        0,
    )
    assert run_verification(order(1), order(2)) == ("failed", 1, 0)
    assert run_verification(order(1, total_amount=201)) == ("failed", 0, 1)
