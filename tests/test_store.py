from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.builders import (
    ONE_DAY,
    NOON,
    append,
    make_delta,
    event,
    event_id,
    make_dataframe,
    values,
    write_tables,
)
from tillbook.sources.datasets import open_tables, read_table
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_scratch_path, get_checkpoint_dir
from tillbook.sources.store import ConcurrentWriteError, Store
from tillbook.sources.tables import ARCHIVE, LEDGER, MINUTE_DELTAS, RAW_ORDERS


def ids(snapshot, table=LEDGER):
    return values(snapshot.read(table), "event_id")


def test_multi_table_commit_is_atomic_and_preserves_old_snapshots(spark, store):
    append(store, LEDGER, [event(1)])
    before = store.snapshot()
    with store.transaction() as txn:
        txn.replace(LEDGER, make_dataframe(spark, LEDGER, [event(2)]))
        txn.append(ARCHIVE, before.read(LEDGER))
        assert store.snapshot() == before
    after = Store(spark, str(store.root)).snapshot()
    assert (ids(after), ids(after, ARCHIVE)) == ([event_id(2)], [event_id(1)])
    assert (ids(before), ids(before, ARCHIVE)) == ([event_id(1)], [])


def test_failed_transaction_commits_nothing(spark, store):
    append(store, LEDGER, [event(1)])
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.append(LEDGER, make_dataframe(spark, LEDGER, [event(2)]))
        raise KeyboardInterrupt
    assert ids(store.snapshot()) == [event_id(1)]


def test_concurrent_write_to_same_table_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.append(LEDGER, make_dataframe(spark, LEDGER, [event(1)]))
        append(Store(spark, str(store.root)), LEDGER, [event(1)])
    assert ids(store.snapshot()) == [event_id(1)]


def test_concurrent_writes_to_different_table_groups_both_commit(spark, store):
    with store.transaction() as slow_txn:
        slow_txn.append(LEDGER, make_dataframe(spark, LEDGER, [event(1)]))
        append(Store(spark, str(store.root)), RAW_ORDERS, [{"event_id": event_id(2)}])
    assert (ids(store.snapshot()), ids(store.snapshot(), RAW_ORDERS)) == (
        [event_id(1)],
        [event_id(2)],
    )
    with pytest.raises(
        ValueError, match="cannot change together"
    ), store.transaction() as cross_group_txn:
        cross_group_txn.assign(LEDGER, {})
        cross_group_txn.assign(RAW_ORDERS, {})


def test_exactly_one_concurrent_writer_commits(spark, store):
    barrier = Barrier(6)

    def try_commit(writer_id):
        try:
            with Store(spark, str(store.root)).transaction() as txn:
                txn.assign(LEDGER, {})
                txn.marks["winner"] = writer_id
                barrier.wait(60)
        except ConcurrentWriteError:
            return None
        return writer_id

    with ThreadPoolExecutor(6) as pool:
        winners = set(pool.map(try_commit, range(6))) - {None}
    assert (winners, store.snapshot().version) == (
        {store.snapshot().marks["winner"]},
        1,
    )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, store):
    with store.transaction() as txn:
        daily_deltas = [
            make_delta(NOON + day * ONE_DAY, 1, 0, 0, 0) for day in range(3)
        ]
        txn.replace(MINUTE_DELTAS, make_dataframe(spark, MINUTE_DELTAS, daily_deltas))
    folders_before = store.snapshot().folders(MINUTE_DELTAS)
    with store.transaction() as txn:
        revised_df = make_dataframe(
            spark, MINUTE_DELTAS, [make_delta(NOON, 5, 0, 0, 0)]
        )
        txn.replace(MINUTE_DELTAS, revised_df, {"2026-03-15", "2026-03-16"})
    after = store.snapshot()
    assert values(after.read(MINUTE_DELTAS), "window_start", "order_count") == [
        (NOON, 5),
        (NOON + 2 * ONE_DAY, 1),
    ]
    assert [
        folders_before[folder]
        for folder in after.folders(MINUTE_DELTAS)
        if folder in folders_before
    ] == ["2026-03-17"]
    assert len(after.read(MINUTE_DELTAS, {"2026-03-17"}).inputFiles()) == 1


def test_empty_append_creates_no_commit(store):
    append(store, LEDGER, [event(1)])
    before = store.snapshot()
    append(store, LEDGER, [])
    assert store.snapshot() == before


def test_adopt_is_zero_copy_idempotent_and_leaves_source_unchanged(
    spark, store, tmp_path
):
    source = open_tables(spark, write_tables(tmp_path, {LEDGER: [event(1)]}), LEDGER)
    assert (
        store.adopt(source, LEDGER).snapshot().read(LEDGER).inputFiles()
        == source.read(LEDGER).inputFiles()
    )
    append(store, LEDGER, [event(2)])
    store.adopt(source, LEDGER)
    assert values(read_table(spark, str(store.root), LEDGER), "event_id") == [
        event_id(1),
        event_id(2),
    ]
    assert ids(source) == [event_id(1)]


def test_last_number_finds_latest_entry_from_any_starting_point(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    for last in range(40):
        assert {folder.last_number(start) for start in (0, last // 2, last)} == {last}
        folder.numbered(last + 1).make_folder()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ledger_events"):
        read_table(spark, str(tmp_path), LEDGER)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/tillbook/job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")


def test_cluster_without_checkpoint_dir_is_rejected():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))
