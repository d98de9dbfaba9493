"""Tests that the streams other than the main ingest can be stopped, resumed and replayed at any point."""

import time
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    append_parquet_file,
    make_delta,
    event,
    event_id,
    make_dataframe,
    message,
    messages,
    order,
    records,
    values,
)
from tests.comparison import assert_same_rows, query_duckdb
from tillbook.operators import identity, joins
from tillbook.plans.ledger.retention import archive_old_events
from tillbook.plans.minutes.reconciliation import find_mismatches
from tillbook.sources.datasets import stream_table
from tillbook.sources.tables import (
    CHECKS,
    HEARTBEAT,
    LEDGER,
    MESSAGES,
    MINUTE_DELTAS,
    PROBE_SENDS,
    PROBE_SIGHTINGS,
    QUARANTINE,
    RAW_ORDERS,
    UNSTORABLE,
)
from tillbook.sources.topic import FileTopic
from tillbook.sqltext import render_statement
from tillbook.streaming.detector import (
    RECENT_DELTAS,
    PassTimes,
    run_remaining_passes,
    start_detector,
    start_live_detector,
    stream_detector_passes,
)
from tillbook.streaming.drills import FailingCommitStore
from tillbook.streaming.end_to_end import read_minute_verdicts, run_pipeline
from tillbook.streaming.finalization import (
    FINAL_MINUTES,
    LATE_EVENTS,
    finalize_batch,
    summarise_minutes,
    start_finalization,
    stream_minute_finalization,
)
from tillbook.streaming.ingest import ingest_batch
from tillbook.streaming.landing import raw_order_landing, start_landing
from tillbook.streaming.probe_latency import (
    compute_probe_outcomes,
    start_probe_matching,
)
from tillbook.streaming.quarantine import start_quarantining_ingest, stream_quarantine
from tillbook.streaming.trailing_hour import (
    TRAILING_HOURS,
    refresh_trailing_hours,
    start_trailing_hours,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"))


def remove_checkpoint_commit(checkpoint: str, batch_id: int) -> None:
    """Simulate a crash between the store commit and the checkpoint commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink()


@pytest.mark.parametrize(
    ("query", "batch_rows"),
    [
        (raw_order_landing, 180),
        (stream_quarantine, 180),
        (stream_minute_finalization, 90),
        (stream_detector_passes, 90),
    ],
)
def test_result_is_independent_of_batch_size(spark, awkward_dir, query, batch_rows):
    small_batch_result = query(spark, awkward_dir, batch_rows=batch_rows).toArrow()
    assert_same_rows(
        small_batch_result, query_duckdb(awkward_dir, render_statement(query.__name__))
    )


@pytest.mark.parametrize("query", [raw_order_landing, stream_quarantine])
def test_batches_above_broadcast_threshold_give_same_result(
    spark, awkward_dir, monkeypatch, query
):
    for module in (identity, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(
        query(spark, awkward_dir).toArrow(),
        query_duckdb(awkward_dir, render_statement(query.__name__)),
    )


def test_landing_keeps_first_write_and_dead_letters_unstorable_messages(
    spark, topic, store, checkpoint
):
    too_long_order = order(2, city="x" * 101)
    max_length_order = order(2, city="\U0001f9ed" * 100)
    first_order = order(1, status="nonsense", timestamp="2026-03-15T17:30:00+05:30")
    topic.publish(
        make_dataframe(
            spark, MESSAGES, messages(first_order, order(1), too_long_order, None)
        )
    )
    start_landing(topic.read_stream(), store, checkpoint).wait()
    topic.publish(
        make_dataframe(
            spark,
            MESSAGES,
            messages(order(1), max_length_order, first_id=10, start=NOON + ONE_HOUR),
        )
    )

    for checkpoint_dir in (checkpoint, f"{checkpoint}-new"):
        start_landing(topic.read_stream(), store, checkpoint_dir).wait()
        snapshot = store.snapshot()
        assert values(
            snapshot.read(RAW_ORDERS), "event_id", "status", "event_timestamp"
        ) == [
            (event_id(1), "nonsense", datetime(2026, 3, 15, 17, 30)),
            (event_id(2), "completed", datetime(2026, 3, 15, 12, 0, 30)),
        ]
        unstorable_rows = values(
            snapshot.read(UNSTORABLE), "message_id", "reason", "payload"
        )
        assert unstorable_rows == [
            (2, "city", messages(too_long_order)[0]["payload"]),
            (3, "event_id", None),
        ]


def test_quarantine_is_idempotent_on_replay_and_store_reconciles(
    spark, topic, store, checkpoint
):
    conflicting_order = order(1, status="failed")
    topic.publish(
        make_dataframe(
            spark,
            MESSAGES,
            messages(
                order(1),
                conflicting_order,
                conflicting_order,
                None,
                order(2, quantity=0),
                order(2),
            ),
        )
    )
    for checkpoint_dir in (checkpoint, f"{checkpoint}-new"):
        start_quarantining_ingest(topic.read_stream(), store, checkpoint_dir).wait()
        snapshot = store.snapshot()
        reasons = values(snapshot.read(QUARANTINE), "message_id", "reason")
        assert reasons == [
            (1, "conflict"),
            (2, "conflict"),
            (3, "event_id"),
            (4, "quantity"),
        ]
        assert values(snapshot.read(LEDGER), "status") == ["completed", "completed"]
    assert find_mismatches(
        snapshot.read(LEDGER), snapshot.read(MINUTE_DELTAS)
    ).isEmpty()


def test_minute_is_finalized_once_after_deadline_and_is_immutable(
    spark, topic, store, checkpoint
):
    def publish_and_finalize(*rows):
        topic.publish(make_dataframe(spark, MESSAGES, rows))
        start_finalization(topic.read_stream(), store, checkpoint).wait()
        return values(
            store.snapshot().read(FINAL_MINUTES), "window_start", "order_count"
        )

    assert (
        publish_and_finalize(
            message(1, order(1), NOON + ONE_MINUTE),
            message(2, order(2), NOON + 3 * ONE_MINUTE),
        )
        == []
    )
    assert publish_and_finalize(
        message(3, order(1), NOON + 4 * ONE_MINUTE),
        message(4, order(3), NOON + ONE_DAY),
    ) == [(NOON, 2)]
    remove_checkpoint_commit(checkpoint, 1)
    assert publish_and_finalize() == [(NOON, 2)]
    assert values(store.snapshot().read(LATE_EVENTS), "event_id") == [event_id(3)]
    assert values(
        summarise_minutes(store.snapshot()),
        "order_count",
        "late_order_count",
        "late_revenue",
    ) == [(2, 1, 200)]


def test_finalization_waits_for_slowest_partition_but_ignores_idle_partitions(
    spark, store
):
    def process_message(message_id, partition, minutes):
        row = {
            **message(message_id, order(message_id), NOON + minutes * ONE_MINUTE),
            "partition_id": partition,
        }
        finalize_batch(store, make_dataframe(spark, MESSAGES, [row]))
        return values(
            store.snapshot().read(FINAL_MINUTES), "window_start", "order_count"
        )

    assert (
        process_message(1, partition=0, minutes=1)
        == process_message(2, partition=0, minutes=5)
        == []
    )
    assert (
        process_message(3, partition=1, minutes=2)
        == process_message(4, partition=0, minutes=12)
        == []
    )
    assert (
        process_message(5, partition=1, minutes=4)
        == process_message(6, partition=2, minutes=1)
        == [(NOON, 2)]
    )
    assert values(store.snapshot().read(LATE_EVENTS), "event_id") == list(
        map(event_id, (2, 4, 5, 6))
    )
    assert values(
        summarise_minutes(store.snapshot()), "order_count", "late_order_count"
    ) == [(3, 3)]


def test_detector_counts_new_batches_with_equal_or_older_timestamps(
    spark, tmp_path, store, checkpoint
):
    delta_topic = FileTopic(
        spark, str(tmp_path / "deltas"), MINUTE_DELTAS, "updated_at"
    )
    schedule = PassTimes(NOON + 5 * ONE_MINUTE, ONE_HOUR)
    for order_count, committed_at in (
        (5, NOON + ONE_MINUTE),
        (7, NOON + ONE_MINUTE),
        (11, NOON + ONE_SECOND),
    ):
        delta_topic.publish(
            make_dataframe(
                spark,
                MINUTE_DELTAS,
                [make_delta(NOON, order_count, 0, 0, 0, updated_at=committed_at)],
            )
        )
    start_detector(delta_topic.read_stream(), store, checkpoint, schedule).wait()
    run_remaining_passes(store, schedule, schedule.first)
    assert values(store.snapshot().read(CHECKS), "current_orders") == [23, 23]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        start_detector(
            delta_topic.read_stream(), store, f"{checkpoint}-new", schedule
        ).wait()


def test_live_detector_logs_failed_pass_and_resumes_heartbeat(
    spark, store, checkpoint, caplog
):
    attempts = []
    fail_once_store = FailingCommitStore(
        spark, str(store.root), is_down=lambda: not attempts
    )

    def record_attempt(now, succeeded):
        attempts.append((succeeded, store.snapshot().has(HEARTBEAT)))

    detector = start_live_detector(
        fail_once_store,
        checkpoint,
        ONE_SECOND,
        lambda: NOON if len(attempts) < 2 else None,
        record_attempt,
    )
    try:
        deadline = time.monotonic() + 180
        while len(attempts) < 2 and time.monotonic() < deadline:
            detector.wait(0.2)
    finally:
        detector.stop()
    assert attempts == [(False, False), (True, True)]
    assert "injected failure" in caplog.text


def test_detector_preserves_first_flagged_at_across_restart(
    spark, tmp_path, store, checkpoint
):
    delta_topic = FileTopic(
        spark, str(tmp_path / "deltas"), MINUTE_DELTAS, "updated_at"
    )
    schedule = PassTimes(NOON + 5 * ONE_MINUTE, ONE_HOUR)

    def publish_and_detect(*deltas):
        delta_topic.publish(make_dataframe(spark, MINUTE_DELTAS, deltas))
        start_detector(delta_topic.read_stream(), store, checkpoint, schedule).wait()
        checks_df = (
            store.snapshot().read(CHECKS).filter("detector = 'failure_rate_spike'")
        )
        return values(
            checks_df.filter(checks_df.window_start == NOON),
            "status",
            "first_flagged_at",
            "evaluated_at",
        )

    history = [
        make_delta(NOON - minutes_ago * ONE_MINUTE, 20, 19, 1000, 1)
        for minutes_ago in range(1, 11)
    ]
    spike = make_delta(NOON, 20, 8, 1000, 12)
    next_commit = make_delta(NOON + 10 * ONE_MINUTE, 1, 1, 5, 0)
    assert publish_and_detect(*history, spike, next_commit) == [
        ("flagged", schedule.first, schedule.first)
    ]

    remove_checkpoint_commit(checkpoint, 0)
    late_successes = make_delta(NOON, 180, 180, 0, 0, updated_at=NOON + 30 * ONE_MINUTE)
    assert publish_and_detect(
        late_successes, make_delta(NOON + 2 * ONE_DAY, 1, 1, 5, 0)
    ) == [("normal", schedule.first, schedule.time_of(23))]
    snapshot = store.snapshot()
    assert max(values(snapshot.read(CHECKS), "current_orders")) == 200
    assert values(snapshot.read(HEARTBEAT), "last_successful_run") == [
        schedule.time_of(47)
    ]
    assert values(snapshot.read(RECENT_DELTAS), "window_start") == [NOON + 2 * ONE_DAY]


def test_live_detector_writes_heartbeat_when_idle_and_evaluates_concurrent_ingest(
    spark, store, checkpoint
):
    def wait_for_rows(table):
        deadline = time.monotonic() + 180
        while store.snapshot().read(table).isEmpty() and time.monotonic() < deadline:
            detector.wait(0.2)
        return store.snapshot().read(table).count()

    event_time = (datetime.now(timezone.utc) - 10 * ONE_MINUTE).isoformat()
    detector = start_live_detector(store, checkpoint, ONE_SECOND)
    try:
        assert wait_for_rows(HEARTBEAT) == 1
        assert (
            ingest_batch(
                store,
                make_dataframe(
                    spark, MESSAGES, messages(order(1, timestamp=event_time))
                ),
            ).accepted
            == 1
        )
        assert wait_for_rows(CHECKS) == 2
    finally:
        detector.stop()


def test_trailing_hours_accept_unbounded_lateness_without_double_counting(
    spark, tmp_path, store, checkpoint
):
    def run_stream(checkpoint_dir):
        start_trailing_hours(
            stream_table(spark, str(tmp_path), LEDGER), store, checkpoint_dir
        ).wait()
        return dict(
            values(store.snapshot().read(TRAILING_HOURS), "window_start", "order_count")
        )

    append_parquet_file(
        tmp_path, LEDGER, [event(1, NOON), event(2, NOON + 9 * ONE_DAY)]
    )
    assert len(run_stream(checkpoint)) == 24
    remove_checkpoint_commit(checkpoint, 0)
    append_parquet_file(tmp_path, LEDGER, [event(3, NOON - ONE_SECOND)])
    windows = run_stream(checkpoint)
    assert [
        windows[NOON - minutes_ago * ONE_MINUTE] for minutes_ago in (0, 5, 55, 60)
    ] == [1, 2, 2, 1]
    assert sum(windows.values()) == 36
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run_stream(f"{checkpoint}-new")


def test_trailing_hours_refresh_tracks_ledger_including_archived_events(spark, store):
    def ingest_and_refresh(*order_numbers):
        ingest_batch(
            store, make_dataframe(spark, MESSAGES, messages(*map(order, order_numbers)))
        )
        refresh_trailing_hours(store)
        return values(store.snapshot().read(TRAILING_HOURS), "order_count")

    assert ingest_and_refresh() == []
    assert ingest_and_refresh(1, 2) == ingest_and_refresh(2) == [2] * 12
    ingest_batch(store, make_dataframe(spark, MESSAGES, messages(order(3))))
    archive_old_events(store, MESSAGES.empty(spark), NOON + ONE_DAY)
    assert ingest_and_refresh(4) == [4] * 12


def test_trailing_hours_refresh_handles_windows_spanning_midnight(spark, store):
    for i, event_time in enumerate(
        ["2026-03-15T00:10Z", "2026-03-14T23:50Z", "2026-03-15T00:00Z"]
    ):
        ingest_batch(
            store,
            make_dataframe(spark, MESSAGES, messages(order(i, timestamp=event_time))),
        )
        refresh_trailing_hours(store)
    windows = values(
        store.snapshot().read(TRAILING_HOURS), "window_start", "order_count"
    )
    assert [order_count for _, order_count in windows] == [
        1,
        1,
        2,
        2,
        *[3] * 8,
        2,
        2,
        1,
        1,
    ]


def test_probe_sends_and_sightings_are_matched_across_restart(
    spark, tmp_path, store, checkpoint
):
    def append_and_match(sent_ids, observations):
        sends = [
            {"run_id": 1, "event_id": probe_id, "sent_at": NOON}
            for probe_id in sent_ids
        ]
        sightings = [
            {
                "run_id": 1,
                "event_id": probe_id,
                "observed_at": NOON + latency * ONE_SECOND,
            }
            for probe_id, latency in observations
        ]
        append_parquet_file(tmp_path, PROBE_SENDS, sends)
        append_parquet_file(tmp_path, PROBE_SIGHTINGS, sightings)
        streams = [
            stream_table(spark, str(tmp_path), table)
            for table in (PROBE_SENDS, PROBE_SIGHTINGS)
        ]
        start_probe_matching(*streams, store, checkpoint).wait()
        return values(
            compute_probe_outcomes(store.snapshot()),
            "event_id",
            "latency_seconds",
            "outcome",
        )

    assert append_and_match(["a", "c"], [("B", 180), ("c", 500)]) == [
        ("a", None, "lost"),
        ("c", 500.0, "timed_out"),
    ]
    assert append_and_match(["b"], [("a", 181), ("c", 2)]) == [
        ("a", 181.0, "timed_out"),
        ("b", 180.0, "visible"),
        ("c", 2.0, "visible"),
    ]
    assert not Path(checkpoint, "state").exists()


def generate_traffic_with_spike():
    """Yield 40 orders per minute at eight list prices for 20 minutes, then one minute of large, mostly failed orders."""
    prices = [1499, 3499, 4999, 1299, 2199, 2999, 1999, 6999]
    baseline = list(
        zip(
            [1, 2, 3, 4] * 10,
            prices * 5,
            (["failed", "pending"] + ["completed"] * 8) * 4,
        )
    )
    spike = [(2, 30_000, "failed")] * 24 + [(2, 30_000, "completed")] * 16
    for i, (quantity, price, status) in enumerate(baseline * 20 + spike):
        event_time = NOON + i * 1.5 * ONE_SECOND
        amounts = {
            "quantity": quantity,
            "unit_price": price,
            "total_amount": quantity * price,
        }
        yield message(
            i,
            order(i, timestamp=event_time.isoformat(), status=status, **amounts),
            event_time,
        )


def test_end_to_end_pipeline_flags_spike_and_is_idempotent(
    spark, topic, store, checkpoint, reports
):
    unstorable = message(
        900, order(900, city="x" * 101, status="pending", timestamp="2026-03-01"), NOON
    )
    topic.publish(
        make_dataframe(spark, MESSAGES, [*generate_traffic_with_spike(), unstorable])
    )
    now = NOON + 24 * ONE_MINUTE

    report = run_pipeline(topic, store, checkpoint, reports, now)
    assert report.passed
    assert values(report.rows, "event_id") == [event_id(900)]
    assert report.summary["detector"] == {"checks": 42, "flagged": 2}
    totals = report.summary["last_24_hours"]
    assert (
        totals["order_count"],
        totals["completed_order_count"],
        totals["failed_order_count"],
    ) == (840, 656, 104)
    assert totals["completed_revenue"] == report.summary["ledger_revenue"] == 6_630_400
    verdicts = records(
        read_minute_verdicts(store.snapshot(), now).orderBy("window_start")
    )
    assert (verdicts[-1]["failure_status"], verdicts[-1]["revenue_status"]) == (
        "flagged",
        "flagged",
    )

    assert (
        run_pipeline(topic, store, f"{checkpoint}-new", reports, now).summary[
            "accepted_events"
        ]
        == 0
    )
    assert (
        records(read_minute_verdicts(store.snapshot(), now).orderBy("window_start"))
        == verdicts
    )
    assert store.snapshot().read(RAW_ORDERS).count() == 840
