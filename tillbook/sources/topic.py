"""A file-based topic that stages rows as Parquet time slices, for ordered streaming without a broker.

Spark's file source cannot guarantee that a directory's files land in the same micro-batch. The stream therefore
reads a one-line marker file (a notice) per slice, and each micro-batch loads the directories its markers refer to.
Batches are ordered by time and never split a ten-second interval, yet each can be written and read in parallel.
"""

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta
from typing import Protocol

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    substring_index,
)

from tillbook.functions.clock import floor_div, to_interval_index
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import COMPRESSION_OPTIONS, temporary_folder
from tillbook.sources.tables import MESSAGES, Table

BATCH_INTERVAL = timedelta(seconds=10)

ROWS_PER_CORE = 250_000
MIN_ROWS_PER_FILE = 1000

# Tasks read whole row groups, so small ones are needed to split a batch evenly. They also limit write buffer size.
ROW_GROUP_BYTES = 2 * 1024 * 1024

# Slice number = publication number * stride + index of the slice within the publication.
_PUBLICATION_STRIDE = 10**9

# The file source orders files by modification time, whose resolution can be this coarse.
_CLOCK_TICK_SECONDS = 0.011

# Let each task keep several slice files open at once, to avoid sorting and spilling all its rows.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", 16

# Payloads are nearly unique, so each row group would build a dictionary only to discard it.
_PAYLOAD_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#payload": "false",
    "parquet.column.statistics.enabled#payload": "false",
}

_TASKS_PER_CORE = 4


def default_batch_rows(spark: SparkSession) -> int:
    """Return the default micro-batch row limit, which scales with cluster size rather than data volume."""
    return spark.sparkContext.defaultParallelism * ROWS_PER_CORE


def slice_number() -> Column:
    """Extract the slice number from the file path of a row read from a topic."""
    return substring_index(
        substring_index("_metadata.file_path", "/slice=", -1), "/", 1
    ).cast("bigint")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read files with several input splits per core, for decoding messages.

    Spark targets one split per core but often creates one extra, leaving a straggler that doubles the stage time.
    """
    return _temporary_conf(
        spark,
        "spark.sql.files.minPartitionNum",
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


class SliceStream:
    """A file topic as the source of one streaming query. ``current`` holds the current batch's slice numbers."""

    def __init__(
        self, topic: "FileTopic", notices_df: DataFrame, slices_per_batch: int
    ):
        self.topic = topic
        self.notices = notices_df
        self.slices_per_batch = slices_per_batch
        self.current: list[int] = []

    def rows_of(self, notices_df: DataFrame) -> DataFrame:
        self.current = sorted(int(row.value) for row in notices_df.collect())
        return self.topic.read_slices(self.current, notices_df.sparkSession)


Source = DataFrame | SliceStream


class Topic(Protocol):
    """The message source interface that the jobs depend on."""

    def read(self) -> DataFrame: ...

    def read_stream(self) -> Source: ...


class FileTopic:
    """A file-based topic at ``location``. Supports one publisher at a time and any number of readers."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: Table = MESSAGES,
        time_column: str = "received_at",
    ):
        self._spark = spark
        self._table = table
        self._time_column = time_column
        self._root = SharedPath(spark, location)
        self._publications = self._root / "publications"

    def publish(self, df: DataFrame, batch_rows: int | None = None) -> "FileTopic":
        """Atomically append ``df`` to the topic.

        Each slice has fewer than ``batch_rows`` rows, not counting its last interval, which is never split.
        """
        row_count = df.count()
        batch_rows = batch_rows or default_batch_rows(self._spark)
        publication = self._publications.last_number() + 1
        slice_starts = (
            self._slice_starts(df, batch_rows) if row_count > batch_rows else []
        )
        numbers = range(
            publication * _PUBLICATION_STRIDE,
            publication * _PUBLICATION_STRIDE + max(len(slice_starts), 1),
        )
        rows_per_file = math.ceil(
            min(row_count, batch_rows) / self._spark.sparkContext.defaultParallelism
        )
        with self._root.temporary_folder() as temp_dir:
            staging_dir = temp_dir / "staged"
            writer = self._with_slice(
                self._table.conform(df), slice_starts, numbers[0]
            ).write.partitionBy("slice")
            writer = writer.options(
                maxRecordsPerFile=max(rows_per_file, MIN_ROWS_PER_FILE),
                **COMPRESSION_OPTIONS,
            )
            writer = writer.options(**_PAYLOAD_PARQUET_OPTIONS)
            with _temporary_conf(df.sparkSession, *_CONCURRENT_WRITERS_CONF):
                writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                    f"{staging_dir}/rows"
                )
            for number in numbers:
                (staging_dir / f"rows/slice={number}").make_folder()
                (staging_dir / f"notices/{number}").create(str(number))
                time.sleep(_CLOCK_TICK_SECONDS)
            self._publications.make_folder()
            staging_dir.rename(self._publications.numbered(publication))
        return self

    def slices(self, first: int = 0) -> list[int]:
        """Return the published slice numbers in ascending order, starting at ``first``."""
        self._check_exists()
        first_publication = first // _PUBLICATION_STRIDE
        publications = range(
            max(first_publication, 1),
            self._publications.last_number(at_least=first_publication) + 1,
        )
        notice_dirs = (
            self._publications.numbered(publication) / "notices"
            for publication in publications
        )
        return sorted(
            number
            for path in notice_dirs
            for number in map(int, path.names())
            if number >= first
        )

    def read_slices(
        self, numbers: Sequence[int], spark: SparkSession | None = None
    ) -> DataFrame:
        paths = [
            f"{self._publications}/{number // _PUBLICATION_STRIDE:010}/rows/slice={number}"
            for number in numbers
        ]
        return (spark or self._spark).read.schema(self._table.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read all rows in the topic as a batch."""
        return self.read_slices(self.slices())

    def read_latest(self) -> DataFrame:
        """Read the rows of the latest publication."""
        return self.read_slices(
            self.slices(self._publications.last_number() * _PUBLICATION_STRIDE)
        )

    def read_stream(self, slices_per_batch: int = 1) -> SliceStream:
        """Stream the topic from the beginning. Increase ``slices_per_batch`` if there are many small publications."""
        self._check_exists()
        reader = self._spark.readStream.option("maxFilesPerTrigger", slices_per_batch)
        return SliceStream(
            self, reader.text(f"{self._publications}/*/notices"), slices_per_batch
        )

    def _check_exists(self) -> None:
        if not self._publications.exists():
            raise FileNotFoundError(f"nothing was ever published to {self._root}")

    def _slice_starts(self, df: DataFrame, batch_rows: int) -> list[int]:
        """Return the first interval index of each slice.

        The unpartitioned window processes one count per interval, at most 8,640 rows per day regardless of volume.
        """
        counts_df = df.groupBy(
            to_interval_index(self._time_column, BATCH_INTERVAL).alias("interval")
        ).count()
        preceding_rows = F.sum("count").over(Window.orderBy("interval")) - col("count")
        slices_df = (
            counts_df.withColumn("slice", floor_div(preceding_rows, batch_rows))
            .groupBy("slice")
            .agg(F.min("interval"))
        )
        return sorted(start for _, start in slices_df.collect())

    def _with_slice(
        self, df: DataFrame, slice_starts: list[int], first_slice: int
    ) -> DataFrame:
        """Add the ``slice`` column. Rebalance to avoid many small files, unless rows are already clustered by time."""
        if len(slice_starts) <= 1:
            return df.withColumn("slice", lit(first_slice))
        bucketizer = Bucketizer(
            splits=[-math.inf, *slice_starts[1:], math.inf],
            inputCol="interval",
            outputCol="slice",
        )
        bucketed_df = bucketizer.transform(
            df.withColumn(
                "interval", to_interval_index(self._time_column, BATCH_INTERVAL)
            )
        ).drop("interval")
        sliced_df = bucketed_df.withColumn(
            "slice", col("slice").cast("bigint") + first_slice
        )
        task_slices_df = sliced_df.select(
            spark_partition_id().alias("task"), "slice"
        ).distinct()
        estimated_files, task_count = task_slices_df.agg(
            count("*"), count_distinct("task")
        ).first()
        return (
            sliced_df
            if estimated_files <= 2 * (task_count + len(slice_starts))
            else sliced_df.hint("rebalance", "slice")
        )


@contextmanager
def temporary_topic(
    spark: SparkSession, table: Table = MESSAGES, time_column: str = "received_at"
) -> Iterator[FileTopic]:
    """Yield a new topic in the shared scratch directory and delete it, including its staged rows, on exit."""
    with temporary_folder(spark) as temp_dir:
        yield FileTopic(spark, str(temp_dir), table, time_column)
