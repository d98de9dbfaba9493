"""Check that micro-batch and read costs do not scale with the total size of the store."""

import json
import re

import pytest
from pyspark.sql.functions import col, expr, xxhash64

from tests.builders import (
    ONE_DAY,
    ONE_MINUTE,
    NOON,
    append,
    event,
    event_id,
    make_dataframe,
    messages,
    order,
    values,
)
from tillbook.operators import joins
from tillbook.operators.decode import valid_orders, with_mentioned_ids
from tillbook.operators.identity import accepted_versions
from tillbook.plans.detection.passes import run_detector_pass
from tillbook.plans.ledger import decisions
from tillbook.plans.reads.metrics import read_period_summary
from tillbook.plans.reads.parameters import Period
from tillbook.sources.files import SharedPath
from tillbook.sources.lookup import stored_matches
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.tables import DECISIONS, LEDGER, MESSAGES, MINUTE_DELTAS
from tillbook.sources.topic import FileTopic
from tillbook.streaming import batches, known_rows
from tillbook.streaming.ingest import drain_topic, ingest_batch, start_ingest


def get_partition_days(files) -> set[str]:
    return {re.search(r"/day=([\d-]+)/", file)[1] for file in files}


def publish_single_row_batches(spark, tmp_path, *payloads) -> FileTopic:
    messages_df = make_dataframe(spark, MESSAGES, messages(*payloads, step=ONE_MINUTE))
    return FileTopic(spark, str(tmp_path / "topic")).publish(messages_df, batch_rows=1)


def test_live_batch_lookup_reads_only_matching_files_without_shuffle(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path / "a store, 100%"))
    append(store, LEDGER, [event(i, NOON - i % 4 * ONE_DAY) for i in range(12)])
    batch_df = make_dataframe(spark, LEDGER, [event(5), event(99)])
    matches_df = stored_matches(store.snapshot(), LEDGER, batch_df, 2)
    matches_df.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert (
        values(matches_df, "event_id"),
        get_partition_days(matches_df.inputFiles()),
    ) == ([event_id(5)], {"2026-03-14"})
    assert (
        stored_matches(
            store.snapshot(), LEDGER, batch_df.filter(col("event_id") > event_id(5)), 1
        ).inputFiles()
        == []
    )


@pytest.mark.parametrize("broadcast_bound", [joins.MAX_BROADCAST_KEYS, 0])
def test_backlog_queries_ledger_once_instead_of_per_batch(
    spark, tmp_path, store, checkpoint, monkeypatch, broadcast_bound
):
    lookups, batch_input_files = [], []

    def spy_stored_matches(*args):
        lookups.append(args)
        return stored_matches(*args)

    def spy_accepted_versions(orders, known):
        batch_input_files.append(known.inputFiles())
        return accepted_versions(orders, known)

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_bound)
    monkeypatch.setattr(known_rows, "stored_matches", spy_stored_matches)
    monkeypatch.setattr(batches, "accepted_versions", spy_accepted_versions)
    append(store, LEDGER, [event(1)])
    topic = publish_single_row_batches(
        spark,
        tmp_path,
        order(2),
        order(1),
        order(2),
        order(3),
        order(2, status="failed"),
    )

    outcomes = drain_topic(topic, store, checkpoint)
    assert [(batch.accepted, bool(batch.conflict)) for batch in outcomes] == [
        (1, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (0, 1),
    ]
    assert (len(lookups), list(map(len, batch_input_files))) == (1, [0, 1, 1, 0, 1])
    assert not any(
        LEDGER.name in file or SharedPath(spark, file).exists()
        for file in sum(batch_input_files, [])
    )


def test_backlog_detects_concurrent_writes_between_batches(
    spark, tmp_path, store, checkpoint
):
    def simulate_concurrent_write(outcome):
        if outcome.batch_id == 0:
            ingest_batch(
                Store(spark, str(store.root)),
                make_dataframe(spark, MESSAGES, messages(order(3))),
            )

    topic = publish_single_row_batches(spark, tmp_path, *map(order, range(4)))
    start_ingest(
        topic.read_stream(), store, checkpoint, on_batch=simulate_concurrent_write
    ).wait()
    assert values(store.snapshot().read(LEDGER), "event_id") == list(
        map(event_id, range(4))
    )


def test_backlog_supports_multiple_slices_per_batch(spark, tmp_path, store, checkpoint):
    topic = publish_single_row_batches(
        spark, tmp_path, *map(order, [1, 1, 1, 1, 2, 3, 3, 4])
    )
    outcomes = []
    start_ingest(
        topic.read_stream(slices_per_batch=2),
        store,
        checkpoint,
        on_batch=outcomes.append,
    ).wait()
    assert [batch.accepted for batch in outcomes] == [1, 0, 2, 1]


def test_reads_and_detector_passes_prune_day_partitions_without_merge(
    spark, store, monkeypatch
):
    for batch in range(3):
        orders = [
            order(
                10 * batch + days_ago, timestamp=(NOON - days_ago * ONE_DAY).isoformat()
            )
            for days_ago in range(5)
        ]
        ingest_batch(store, make_dataframe(spark, MESSAGES, messages(*orders)))
    summary_df = read_period_summary(
        spark,
        str(store.root),
        period=Period(NOON - 3 * ONE_DAY, NOON - 3 * ONE_DAY + ONE_MINUTE),
    )
    assert (
        values(summary_df, "order_count"),
        get_partition_days(summary_df.inputFiles()),
    ) == ([3], {"2026-03-12"})

    reads_by_table, original_read = {}, Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args: reads_by_table.setdefault(args[1], original_read(*args)),
    )
    run_detector_pass(store, NOON + 5 * ONE_MINUTE)
    assert get_partition_days(reads_by_table[MINUTE_DELTAS].inputFiles()) == {
        "2026-03-14",
        "2026-03-15",
    }


def spy_on_decoded_ids(monkeypatch, module) -> list[int]:
    """Patch ``module.valid_orders`` and return a list that collects the message IDs passed to it."""
    decoded_ids = []

    def spy_valid_orders(messages_df):
        decoded_ids.extend(values(messages_df, "message_id"))
        return valid_orders(messages_df)

    monkeypatch.setattr(module, "valid_orders", spy_valid_orders)
    return decoded_ids


def test_only_ids_in_multiple_slices_are_decoded_up_front(
    spark, tmp_path, store, checkpoint, monkeypatch
):
    decoded_ids = spy_on_decoded_ids(monkeypatch, batches)
    append(store, LEDGER, [event(1)])
    outcomes = drain_topic(
        publish_single_row_batches(spark, tmp_path, *map(order, [2, 1, 3, 2])),
        store,
        checkpoint,
    )
    assert ([batch.accepted for batch in outcomes], decoded_ids) == (
        [1, 0, 1, 0],
        [0, 3],
    )


def test_only_duplicate_messages_are_rescanned_for_ids(
    spark, tmp_path, store, checkpoint, monkeypatch
):
    scanned_ids = []

    def spy_with_mentioned_ids(messages_df):
        scanned_ids.append(values(messages_df, "message_id"))
        return with_mentioned_ids(messages_df)

    monkeypatch.setattr(known_rows, "with_mentioned_ids", spy_with_mentioned_ids)
    outcomes = drain_topic(
        publish_single_row_batches(spark, tmp_path, *map(order, [2, 1, 3, 2])),
        store,
        checkpoint,
    )
    assert ([batch.accepted for batch in outcomes], scanned_ids) == (
        [1, 1, 1, 0],
        [[0, 1, 2, 3], [0, 3]],
    )


def test_backlog_deduplication_handles_escaped_and_nested_ids(
    spark, tmp_path, store, checkpoint
):
    # Synthetic payloads: one with Unicode escapes in its key and ID, and one that references another order's ID.
    escaped_payload = (
        json.dumps(order(1, note="100%"))
        .replace("event_id", "\\u0065vent_id")
        .replace("abc", "\\u0041Bc")
    )
    nested_payload = {"replaces": {"event_id": event_id(3)}, **order(2)}
    outcomes = drain_topic(
        publish_single_row_batches(
            spark, tmp_path, order(1), escaped_payload, nested_payload, order(3)
        ),
        store,
        checkpoint,
    )
    assert [(batch.accepted, batch.rejected) for batch in outcomes] == [
        (1, 0),
        (0, 0),
        (1, 0),
        (1, 0),
    ]


def test_bounded_bitmap_filter_keeps_all_keys_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 128)
    bitmap_df = joins.build_bitmap_filter(spark.range(500), xxhash64("id"))
    matched_ids = values(
        joins.apply_bitmap_filter(spark.range(5000), xxhash64("id"), bitmap_df), "id"
    )
    assert (
        matched_ids[:500] == list(range(500))
        and len(matched_ids) < 900
        and bitmap_df.count() <= 128
    )


def test_apply_decisions_decodes_only_messages_with_matching_event_ids(
    spark, store, reports, monkeypatch
):
    decoded_ids = spy_on_decoded_ids(monkeypatch, decisions)
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        messages(order(1), order(2), order(1, status="failed"), order(3)),
    )
    decision = {
        "decision_id": 1,
        "event_id": event_id(1).upper(),
        "message_id": 2,
        "decided_at": NOON,
    }
    decisions.apply_decisions(
        store, make_dataframe(spark, DECISIONS, [decision]), messages_df, reports
    )
    assert (values(store.snapshot().read(LEDGER), "status"), decoded_ids) == (
        ["failed"],
        [0, 2],
    )


def test_storage_per_event_is_smaller_than_event_id_string(spark, store):
    events_df = (
        spark.range(50_000)
        .crossJoin(make_dataframe(spark, LEDGER, [event(1)]))
        .withColumn("event_id", expr("uuid()"))
    )
    with store.transaction() as txn:
        txn.append(LEDGER, events_df)
    assert store.root.size().bytes < 50_000 * len(event_id(1))
