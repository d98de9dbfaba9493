import pytest

from tests.builders import (
    ONE_DAY,
    ONE_MINUTE,
    NOON,
    event_id,
    make_dataframe,
    messages,
    order,
    values,
)
from tillbook.plans.ledger.decisions import apply_decisions
from tillbook.plans.minutes.reconciliation import reconcile
from tillbook.sources.tables import DECISIONS, LEDGER, MESSAGES
from tillbook.sources.topic import FileTopic
from tillbook.streaming.drills import InjectedCommitError, FailingCommitStore
from tillbook.streaming.ingest import (
    PayloadConflictError,
    drain_topic,
    get_stopping_conflict,
)
from tillbook.streaming.resolution import resolve_and_resume

SENT_ORDERS = [
    order(1),
    order(1, status="failed", timestamp="2026-03-10"),
    order(2),
    order(2, status="pending"),
    order(3),
]


@pytest.fixture
def topic(spark, tmp_path, store, checkpoint):
    """Return a topic whose ingestion has stopped on the conflict at message 1."""
    topic = FileTopic(spark, str(tmp_path / "topic")).publish(
        make_dataframe(spark, MESSAGES, messages(*SENT_ORDERS, step=ONE_MINUTE))
    )
    drain_topic(topic, store, checkpoint)
    return topic


def decisions(spark, *rows):
    return make_dataframe(
        spark, DECISIONS, [dict(zip(DECISIONS.columns, row)) for row in rows]
    )


def read_ledger_statuses(store):
    return [
        status
        for _, status in values(store.snapshot().read(LEDGER), "event_id", "status")
    ]


def test_ingest_and_replay_stop_only_on_unresolved_conflicts(
    spark, topic, store, checkpoint, reports
):
    first_decisions = decisions(spark, (1, event_id(1).upper(), 1, NOON))
    with pytest.raises(PayloadConflictError, match="message 3"):
        resolve_and_resume(first_decisions, topic, store, checkpoint, reports)
    assert read_ledger_statuses(store) == ["failed", "completed"]

    second_decisions = decisions(
        spark,
        (2, event_id(2), None, NOON),
        (3, event_id(2), 4, NOON),
        (4, event_id(9), None, NOON),
    )
    report = resolve_and_resume(second_decisions, topic, store, checkpoint, reports)
    assert (values(report.rows, "decision_id"), report.summary["corrected_events"]) == (
        [3, 4],
        0,
    )
    assert read_ledger_statuses(store) == ["failed", "completed", "completed"]

    resolved_snapshot = store.snapshot()
    assert get_stopping_conflict(drain_topic(topic, store, f"{checkpoint}-new")) is None
    apply_decisions(
        store, first_decisions.union(second_decisions), topic.read(), reports
    )
    assert (
        store.snapshot() == resolved_snapshot
        and reconcile(resolved_snapshot, reports).passed
    )


def test_latest_decision_wins_and_failed_commit_has_no_effect(
    spark, topic, store, reports
):
    def apply_and_read_statuses(target_store, *decision):
        apply_decisions(target_store, decisions(spark, decision), topic.read(), reports)
        return read_ledger_statuses(store)

    with pytest.raises(InjectedCommitError):
        apply_and_read_statuses(
            FailingCommitStore(spark, str(store.root)), 1, event_id(1), 1, NOON
        )
    assert read_ledger_statuses(store) == ["completed"]
    assert (
        apply_and_read_statuses(store, 1, event_id(1), 1, NOON)
        == apply_and_read_statuses(store, 2, event_id(1), 0, NOON - ONE_DAY)
        == ["failed"]
    )
    assert apply_and_read_statuses(store, 3, event_id(1), None, NOON) == ["completed"]
    assert reconcile(store.snapshot(), reports).passed
