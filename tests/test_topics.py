from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    sha2,
    spark_partition_id,
    timestamp_micros,
    when,
)

from tests.builders import (
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    make_dataframe,
    message,
    records,
    values,
)
from tillbook.sources import topic as topic_module
from tillbook.sources.broker import BrokerTopic
from tillbook.sources.files import SharedPath
from tillbook.sources.tables import MESSAGES, Table
from tillbook.sources.topic import (
    MIN_ROWS_PER_FILE,
    FileTopic,
    slice_number,
    temporary_topic,
)
from tillbook.streaming.runner import RunningStream

KAFKA_RECORDS = Table(
    "records",
    {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    },
)


def collect_batches(topic, checkpoint, **options):
    batches = []
    RunningStream(
        topic.read_stream(**options),
        lambda batch_df, _: batches.append(records(batch_df)),
        checkpoint,
    ).wait()
    return batches


def test_batches_are_time_ordered_and_never_split_an_interval(
    spark, tmp_path, checkpoint
):
    rng = Random(1)
    seconds = [rng.randrange(600) for _ in range(40)] + [305] * 30
    rows = [
        message(i, "x", NOON + second * ONE_SECOND) for i, second in enumerate(seconds)
    ]
    topic = FileTopic(spark, str(tmp_path / "topic")).publish(
        make_dataframe(spark, MESSAGES, rows), batch_rows=4
    )
    batches = collect_batches(topic, checkpoint)

    assert sorted(row["message_id"] for batch in batches for row in batch) == list(
        range(70)
    )
    intervals = [
        [(row["received_at"] - NOON) // (10 * ONE_SECOND) for row in batch]
        for batch in batches
    ]
    assert len(intervals) > 8
    assert all(
        max(earlier) < min(later) for earlier, later in zip(intervals, intervals[1:])
    )

    topic.publish(
        make_dataframe(spark, MESSAGES, [message(70, "x", NOON + 20 * ONE_MINUTE)])
    )
    assert [
        [row["message_id"] for row in batch]
        for batch in collect_batches(topic, checkpoint)
    ] == [[70]]
    assert topic.read().count() == 71

    sizes = [*map(len, batches), 1]
    three_slice_batches = collect_batches(
        topic, f"{checkpoint}-new", slices_per_batch=3
    )
    assert list(map(len, three_slice_batches)) == [
        sum(sizes[start : start + 3]) for start in range(0, len(sizes), 3)
    ]


def make_evenly_spaced_messages(
    spark, count: int, interval_micros: int, shuffled: bool = False
):
    """Build messages in eight partitions, each covering a contiguous time range unless ``shuffled`` is set."""
    position = col("id") * 7919 % count if shuffled else col("id")
    columns = {
        name: lit(None).cast(data_type) for name, data_type in MESSAGES.fields.items()
    }
    columns["received_at"] = timestamp_micros(position * interval_micros)
    return spark.range(count, numPartitions=8).withColumns(columns)


def test_skewed_interval_stays_in_one_batch_with_one_file_per_core(
    spark, tmp_path, checkpoint
):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = make_evenly_spaced_messages(
        spark, cores * MIN_ROWS_PER_FILE, 0
    ).coalesce(1)
    topic = FileTopic(spark, str(tmp_path / "topic")).publish(skewed_df, batch_rows=3)
    assert (
        values(topic.read().groupBy("_metadata.file_path").count(), "count")
        == [MIN_ROWS_PER_FILE] * cores
    )
    assert list(map(len, collect_batches(topic, checkpoint))) == [
        cores * MIN_ROWS_PER_FILE
    ]


@pytest.mark.parametrize("batches", [2, 100])
def test_batch_size_limit_is_independent_of_backlog_size(
    spark, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(topic_module, "ROWS_PER_CORE", 10)
    max_batch_rows = 10 * spark.sparkContext.defaultParallelism
    topic = FileTopic(spark, str(tmp_path)).publish(
        make_evenly_spaced_messages(spark, 1, 0)
    )
    topic.publish(make_evenly_spaced_messages(spark, batches * max_batch_rows, 10**6))
    assert (
        values(topic.read_latest().groupBy(slice_number()).count(), "count")
        == [max_batch_rows] * batches
    )


@pytest.mark.parametrize(("shuffled", "files"), [(False, 12), (True, 5)])
def test_publish_shuffles_only_rows_not_clustered_by_time(
    spark, tmp_path, shuffled, files
):
    topic = FileTopic(spark, str(tmp_path)).publish(
        make_evenly_spaced_messages(spark, 400, 10**6, shuffled), batch_rows=80
    )
    assert len(topic.read().inputFiles()) == files


def test_failed_publish_leaves_topic_unchanged(spark, tmp_path):
    messages_df = make_dataframe(
        spark, MESSAGES, [message(i, "x", NOON + i * ONE_MINUTE) for i in range(9)]
    )
    topic = FileTopic(spark, str(tmp_path)).publish(messages_df)
    failing_df = messages_df.withColumn(
        "payload",
        when(col("message_id") == 8, raise_error("unreadable")).otherwise("x"),
    )
    with pytest.raises(PySparkException, match="unreadable"):
        topic.publish(failing_df.repartition(2), batch_rows=2)
    assert topic.read().count() == topic.read_latest().count() == 9


def test_temporary_topic_is_removed_on_failure(spark):
    with pytest.raises(KeyError), temporary_topic(spark) as topic:
        files = (
            topic.publish(make_dataframe(spark, MESSAGES, [message(1, "x", NOON)]))
            .read()
            .inputFiles()
        )
        raise KeyError
    assert {SharedPath(spark, file).exists() for file in files} == {False}


def test_missing_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FileTopic(spark, str(tmp_path / "tpoic")).read_stream()


def test_broker_topic_reads_from_earliest_offset_in_bounded_batches(spark):
    kafka_rows = [
        {
            "key": b"Kettle",
            "value": "café".encode(),
            "partition": 0,
            "offset": 7,
            "timestamp": NOON,
        },
        {"partition": 1, "offset": 7, "timestamp": NOON},
    ]
    session = Mock()
    session.readStream.load.return_value = make_dataframe(
        spark, KAFKA_RECORDS, kafka_rows
    )
    # The address is a placeholder; no broker is contacted.
    messages_df = BrokerTopic(
        session, "broker.invalid:9092", "orders", client_settings={"client.id": "shop"}
    ).read_stream()

    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "shop",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10_000,
    }
    assert messages_df.dtypes == list(MESSAGES.fields.items())
    first, second = records(messages_df)
    assert (first["message_key"], first["payload"], second["payload"]) == (
        "Kettle",
        "café",
        None,
    )
    assert first["message_id"] != second["message_id"]


def test_publish_avoids_sort_and_preserves_session_conf(spark, tmp_path):
    FileTopic(spark, str(tmp_path)).publish(
        make_evenly_spaced_messages(spark, 400, 10**6), batch_rows=80
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_large_slice_file_is_splittable_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic_module, "MIN_ROWS_PER_FILE", 150_000)
    messages_df = make_evenly_spaced_messages(spark, 150_000, 1).withColumn(
        "payload", sha2(col("received_at").cast("string"), 512)
    )
    topic_df = FileTopic(spark, str(tmp_path)).publish(messages_df.coalesce(1)).read()
    assert len(topic_df.inputFiles()) == 1
    assert (
        max(values(topic_df.groupBy(spark_partition_id()).count(), "count")) < 150_000
    )


def test_cache_compression_is_disabled_only_in_stream_session(
    spark, tmp_path, checkpoint
):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed_values = []
    stream_df = (
        FileTopic(spark, str(tmp_path / "topic"))
        .publish(make_evenly_spaced_messages(spark, 1, 0))
        .read_stream()
    )
    RunningStream(
        stream_df,
        lambda batch_df, _: observed_values.append(
            batch_df.sparkSession.conf.get(conf_key)
        ),
        checkpoint,
    ).wait()
    assert (observed_values, spark.conf.get(conf_key)) == (["false"], "true")


def test_large_batch_is_read_with_multiple_tasks_per_core(spark, tmp_path, checkpoint):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    stream_df = (
        FileTopic(session, str(tmp_path / "topic"))
        .publish(make_evenly_spaced_messages(session, 8000, 1))
        .read_stream()
    )
    RunningStream(
        stream_df,
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
        checkpoint,
    ).wait()
    assert partition_counts[0] >= 3 * spark.sparkContext.defaultParallelism


def test_payloads_are_staged_without_dictionary_encoding(spark, tmp_path):
    messages_df = make_dataframe(
        spark, MESSAGES, [message(i, "x", NOON) for i in range(50)]
    ).coalesce(1)
    topic = FileTopic(spark, str(tmp_path / "topic")).publish(messages_df)
    [file] = tmp_path.rglob("*.parquet")
    payload_metadata = (
        pq.read_metadata(file)
        .row_group(0)
        .column(list(MESSAGES.columns).index("payload"))
    )
    assert (payload_metadata.has_dictionary_page, values(topic.read(), "payload")) == (
        False,
        ["x"] * 50,
    )
