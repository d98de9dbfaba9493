"""Tests for the cost of quarantining a batch's bad messages. The corrupt payload is synthetic."""

from tests.builders import make_dataframe, messages, order, values
from tillbook.plans.ledger.recording import set_aside
from tillbook.sources.tables import MESSAGES, QUARANTINE
from tillbook.streaming import quarantine


def test_quarantined_messages_are_cached_to_avoid_recomputing_reason_join(
    spark, store, monkeypatch
):
    cached_flags = []

    def set_aside_spy(txn, table, quarantined_df, count):
        cached_flags.append(quarantined_df.is_cached)
        set_aside(txn, table, quarantined_df, count)

    monkeypatch.setattr(quarantine, "set_aside", set_aside_spy)
    quarantine.quarantine_batch(
        store, make_dataframe(spark, MESSAGES, messages(order(1), "not-json"))
    )
    assert (values(store.snapshot().read(QUARANTINE), "payload"), cached_flags) == (
        ["not-json"],
        [True],
    )
