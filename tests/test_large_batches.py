"""Tests that large micro-batches sort only potential duplicates and use small shuffle partitions for parallel writes."""

from tests.builders import (
    append,
    event,
    event_id,
    make_dataframe,
    messages,
    order,
    values,
)
from tillbook.operators import identity
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import accepted_versions
from tillbook.sources.tables import LEDGER, MESSAGES
from tillbook.sources.topic import FileTopic
from tillbook.streaming import batches
from tillbook.streaming.runner import RunningStream


def test_sorts_only_existing_or_duplicate_event_ids(spark, store, monkeypatch):
    compared_ids = []

    def accepted_versions_spy(orders_df, ledger_df):
        compared_ids.extend(values(orders_df, "event_id"))
        return accepted_versions(orders_df, ledger_df)

    monkeypatch.setattr(batches, "MAX_UNSIEVED_ROWS", 0)
    monkeypatch.setattr(identity, "accepted_versions", accepted_versions_spy)
    append(store, LEDGER, [event(1), event(2)])
    payloads = [
        *map(order, [1, 3, 3, 4, 5, 6]),
        order(2, status="failed"),
        order(4, status="failed"),
    ]
    messages_df = make_dataframe(spark, MESSAGES, messages(*payloads))
    with store.transaction() as txn, batches.examined(messages_df, txn) as batch:
        expected_df = accepted_versions(
            valid_orders(messages_df), txn.base.read(LEDGER)
        )
        assert values(batch.versions, *expected_df.columns) == values(
            expected_df, *expected_df.columns
        )
        assert (batch.new_count, batch.disputed_count) == (4, 2)
    assert compared_ids == list(map(event_id, [1, 2, 3, 3, 4, 4]))


def test_batch_uses_small_shuffle_partitions_without_modifying_caller_session(
    spark, tmp_path, checkpoint
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partition_sizes = []
    source_df = (
        FileTopic(spark, str(tmp_path / "topic"))
        .publish(make_dataframe(spark, MESSAGES, messages(order(1))))
        .read_stream()
    )
    RunningStream(
        source_df,
        lambda batch_df, _: partition_sizes.append(
            batch_df.sparkSession.conf.get(conf_key)
        ),
        checkpoint,
    ).wait()
    assert (partition_sizes, spark.conf.get(conf_key, None)) == (["16m"], None)
