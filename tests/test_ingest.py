import time
from contextlib import nullcontext
from datetime import timedelta

import pytest

from tests.builders import (
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    event_id,
    make_dataframe,
    message,
    messages,
    order,
    values,
)
from tests.comparison import assert_same_rows, query_duckdb
from tillbook.functions.totals import TOTALS, metrics, summed_totals
from tillbook.operators import joins
from tillbook.operators.minutes import get_overall_minutes
from tillbook.plans.minutes.reconciliation import find_mismatches
from tillbook.sources.datasets import Workspace
from tillbook.sources.store import Store
from tillbook.sources.tables import LEDGER, MESSAGES, MINUTE_DELTAS
from tillbook.sources.topic import FileTopic
from tillbook.sqltext import render_statement
from tillbook.streaming import batches, ingest, known_rows
from tillbook.streaming.drills import (
    InjectedCommitError,
    FailingCommitStore,
    run_commit_failure_drill,
)
from tillbook.streaming.ingest import (
    PayloadConflictError,
    drain_topic,
    ingest_batch,
    order_stream_ingest,
    start_ingest,
)
from tillbook.streaming.recovery import run_recovery_drill, run_two_path_recovery_drill

FIRST_ORDERS = [
    order(1, event_id=event_id(1).upper()),
    order(
        1,
        city="Elsewhere",
        timestamp="2026-03-15T17:30:30+05:30",
        total_amount="200.00",
    ),
    order(2, status="failed"),
    order(3, status="pending", timestamp="2026-03-15T12:01:00Z"),
    order(4, total_amount=201),
]
LATE_ORDER = order(
    5, timestamp="2026-03-15T17:30:59+05:30", unit_price=300, total_amount=600
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic")).publish(
        make_dataframe(spark, MESSAGES, messages(*FIRST_ORDERS))
    )


def later(spark, *payloads):
    return make_dataframe(
        spark, MESSAGES, messages(*payloads, first_id=100, start=NOON + 30 * ONE_MINUTE)
    )


def minutes(store):
    metrics_df = get_overall_minutes(store.snapshot().read(MINUTE_DELTAS)).select(
        "window_start", *metrics()
    )
    return {row[0]: row[1:] for row in values(metrics_df, *metrics_df.columns)}


def read_ledger_ids(store):
    return values(store.snapshot().read(LEDGER), "event_id")


@pytest.mark.parametrize("broadcast_bound", [joins.MAX_BROADCAST_KEYS, 0])
def test_deduplicates_events_and_applies_late_events_to_their_window(
    spark, store, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_bound)
    outcome = ingest_batch(
        store, make_dataframe(spark, MESSAGES, messages(*FIRST_ORDERS))
    )
    assert (outcome.messages, outcome.rejected, outcome.accepted, outcome.conflict) == (
        5,
        1,
        3,
        None,
    )
    assert minutes(store) == {
        NOON: (2, 1, 200, 1, 200.0, 0.5),
        NOON + ONE_MINUTE: (1, 0, 0, 0, None, 0.0),
    }

    another_writer = Store(spark, str(store.root))
    assert (
        ingest_batch(another_writer, later(spark, *FIRST_ORDERS, LATE_ORDER)).accepted
        == 1
    )
    assert minutes(store)[NOON] == (3, 2, 800, 1, 400.0, 1 / 3)
    snapshot = store.snapshot()
    dimension_totals_df = (
        snapshot.read(MINUTE_DELTAS).groupBy("dimension").agg(*summed_totals())
    )
    assert values(dimension_totals_df, *TOTALS) == [(4, 2, 800, 1)] * 3
    assert find_mismatches(
        snapshot.read(LEDGER), snapshot.read(MINUTE_DELTAS)
    ).isEmpty()


def test_payload_conflict_stops_stream_after_committing_earlier_intervals(
    spark, topic, store, checkpoint
):
    interval_start = NOON + 30 * ONE_MINUTE
    message_rows = [
        message(10, order(10), interval_start - timedelta(microseconds=1)),
        message(11, order(11), interval_start),
        message(12, order(1, status="failed"), interval_start + 9 * ONE_SECOND),
        message(13, order(13), interval_start + ONE_MINUTE),
    ]
    topic.publish(make_dataframe(spark, MESSAGES, message_rows))
    for _restart in range(2):
        with pytest.raises(PayloadConflictError) as exc:
            start_ingest(topic.read_stream(), store, checkpoint).wait()
        assert (exc.value.event_id, exc.value.message_id, exc.value.stopped_at) == (
            event_id(1),
            12,
            interval_start,
        )
        assert read_ledger_ids(store) == [event_id(number) for number in (1, 2, 3, 10)]
        assert minutes(store)[NOON][:3] == (3, 2, 400)


def test_restart_resumes_and_replay_after_checkpoint_loss_is_idempotent(
    spark, topic, store, checkpoint
):
    assert [batch.accepted for batch in drain_topic(topic, store, checkpoint)] == [3]
    topic.publish(later(spark, *FIRST_ORDERS, LATE_ORDER))
    assert [
        (batch.messages, batch.accepted)
        for batch in drain_topic(topic, store, checkpoint)
    ] == [(6, 1)]
    snapshot_before_replay = store.snapshot()
    replayed_batches = drain_topic(topic, store, f"{checkpoint}-new")
    assert [(batch.messages, batch.accepted) for batch in replayed_batches] == [
        (5, 0),
        (6, 0),
    ]
    assert store.snapshot() == snapshot_before_replay


def test_batch_failing_before_commit_is_not_visible_and_is_retried(
    spark, topic, store, checkpoint
):
    with pytest.raises(InjectedCommitError):
        drain_topic(topic, FailingCommitStore(spark, str(store.root)), checkpoint)
    assert (store.root / "data").names() == [LEDGER.name, MINUTE_DELTAS.name]
    assert (read_ledger_ids(store), minutes(store)) == ([], {})
    assert [
        (batch.batch_id, batch.accepted)
        for batch in drain_topic(topic, store, checkpoint)
    ] == [(0, 3)]


def test_crash_between_commit_and_checkpoint_does_not_double_count(
    topic, store, checkpoint
):
    def crash(outcome):
        raise ConnectionError("lost")

    with pytest.raises(ConnectionError):
        start_ingest(topic.read_stream(), store, checkpoint, on_batch=crash).wait()
    assert [
        (batch.batch_id, batch.accepted)
        for batch in drain_topic(topic, store, checkpoint)
    ] == [(0, 0)]
    assert minutes(store)[NOON][:3] == (2, 1, 200)


def test_ingest_result_does_not_depend_on_caching(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(batches, "cached", nullcontext)
    uncached_result = order_stream_ingest(spark, awkward_dir, batch_rows=300).toArrow()
    assert_same_rows(
        uncached_result,
        query_duckdb(awkward_dir, render_statement("order_stream_ingest")),
    )


def test_small_batch_writes_one_file_per_table_regardless_of_shuffle_partitions(
    spark, tmp_path, checkpoint
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    original_conf = session.conf.getAll
    messages_df = make_dataframe(session, MESSAGES, messages(*map(order, range(200))))
    store = Store(session, str(tmp_path / "store"))
    drain_topic(
        FileTopic(session, str(tmp_path / "topic")).publish(messages_df),
        store,
        checkpoint,
    )
    assert [
        len(store.snapshot().read(table).inputFiles())
        for table in (LEDGER, MINUTE_DELTAS)
    ] == [1, 1]
    assert session.conf.getAll == original_conf


def test_running_stream_ingests_newly_published_messages(
    spark, topic, store, checkpoint
):
    outcomes = []
    stream = start_ingest(
        topic.read_stream(),
        store,
        checkpoint,
        timedelta(milliseconds=200),
        outcomes.append,
    )
    try:
        topic.publish(later(spark, LATE_ORDER))
        deadline = time.monotonic() + 180
        while len(outcomes) < 2 and time.monotonic() < deadline:
            stream.wait(0.2)
        assert stream.query.isActive
    finally:
        stream.stop()
    assert [batch.accepted for batch in outcomes] == [3, 1]


def test_minute_table_does_not_depend_on_batch_size(spark, awkward_dir):
    small_batch_result = order_stream_ingest(
        spark, awkward_dir, batch_rows=120
    ).toArrow()
    assert_same_rows(
        small_batch_result,
        query_duckdb(awkward_dir, render_statement("order_stream_ingest")),
    )


def test_recovery_drill_passes_with_duplicated_backlog(spark):
    backlog_df = later(spark, *[*FIRST_ORDERS, LATE_ORDER] * 2)
    report = run_recovery_drill(
        Workspace(spark, "test"),
        make_dataframe(spark, MESSAGES, messages(*FIRST_ORDERS)),
        backlog_df,
    )
    assert report.passed
    assert report.summary["messages_after_restart"] == 12
    assert report.summary["recovered"] == dict(zip(TOTALS, (1, 1, 600, 0)))
    assert '"result": "passed"' in (report.folder / "summary.json").read_text()


def test_recovery_drill_fails_if_minute_table_diverges_from_ledger(spark, monkeypatch):
    monkeypatch.setattr(
        ingest, "record_events", lambda txn, events_df: txn.append(LEDGER, events_df)
    )
    report = run_recovery_drill(
        Workspace(spark, "test"), MESSAGES.empty(spark), later(spark, LATE_ORDER)
    )
    assert not report.passed
    assert report.summary["mismatching_minute_keys"] == 3


def test_recovery_drill_fails_if_existing_events_are_not_deduplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(known_rows, "stored_matches", lambda *_: LEDGER.empty(spark))
    pre_crash_df = make_dataframe(spark, MESSAGES, messages(*FIRST_ORDERS))
    report = run_recovery_drill(
        Workspace(spark, "test"), pre_crash_df, later(spark, *FIRST_ORDERS)
    )
    assert not report.passed
    assert (
        report.summary["expected"]["order_count"],
        report.summary["recovered"]["order_count"],
    ) == (0, 3)


@pytest.mark.parametrize(("city", "raw_rows"), [("Lumik", 1), ("x" * 101, 0)])
def test_two_path_recovery_drill_requires_every_event_in_both_tables(
    spark, city, raw_rows
):
    backlog_df = later(
        spark, *[order(2, status="failed"), {**LATE_ORDER, "city": city}] * 2
    )
    pre_crash_df = make_dataframe(spark, MESSAGES, messages(*FIRST_ORDERS))
    report = run_two_path_recovery_drill(
        Workspace(spark, "test"), pre_crash_df, backlog_df
    )
    expected = [
        (event_id(2), 0, 1, 1, 0, True),
        (event_id(5), 600, 1, raw_rows, 600, raw_rows == 1),
    ]
    assert values(report.rows, *report.rows.columns) == expected
    assert (report.passed, report.summary["ledger_revenue"]) == (raw_rows == 1, 600)
    assert (
        report.summary["landing_repeated_its_crashed_batch"]
        and report.summary["ingest_resumed_at_batch"] == 1
    )


def test_commit_failure_drill_logs_when_no_failure_is_injected(
    spark, empty_dir, caplog
):
    run_commit_failure_drill(spark, empty_dir)
    assert "no failure was injected" in caplog.text
