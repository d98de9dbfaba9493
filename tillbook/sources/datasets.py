"""Readers for the tables in a ``data_dir``, which is either a store or a plain directory of ``NAME.parquet``."""

import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.store import Manifest, Snapshot, Store
from tillbook.sources.tables import (
    ARCHIVE,
    LEDGER,
    MESSAGES,
    PROBE_SENDS,
    PROBE_SIGHTINGS,
    SCENARIO_CASES,
    SCENARIO_HISTORY,
    Table,
)
from tillbook.sources.topic import FileTopic, temporary_topic

BYTES_PER_TASK = 128 * 1024 * 1024


def _table_path(spark: SparkSession, data_dir: str, table: Table) -> SharedPath:
    return SharedPath(spark, f"{data_dir}/{table.name}.parquet")


def open_tables(
    spark: SparkSession, data_dir: str, *required: Table, optional: Sequence[Table] = ()
) -> Snapshot:
    """Return a consistent snapshot of several tables. A missing ``optional`` table reads as empty."""
    snapshot = Store(spark, data_dir).snapshot()
    if not snapshot.version:
        paths = {
            table.name: _table_path(spark, data_dir, table)
            for table in (*required, *optional)
        }
        existing_tables = {
            name: {str(path): None} for name, path in paths.items() if path.exists()
        }
        snapshot = Snapshot(spark, {data_dir: Manifest(tables=existing_tables)})
    for table in required:
        if not snapshot.has(table):
            raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return snapshot


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    days: Collection[str] | None = None,
) -> DataFrame:
    return open_tables(spark, data_dir, table).read(table, days)


def recorded_events(snapshot: Snapshot) -> DataFrame:
    """Return all accepted events: the ledger plus the rows that retention has moved to the archive."""
    ledger_df = snapshot.read(LEDGER)
    return (
        ledger_df.unionByName(snapshot.read(ARCHIVE))
        if snapshot.has(ARCHIVE)
        else ledger_df
    )


def compute_day_checksums(snapshot: Snapshot, table: Table) -> dict[str, int]:
    """Return a checksum of each day's directory paths. Jobs can save these to detect changed partitions later."""
    checksums: dict[str, int] = {}
    for folder, day in sorted(snapshot.folders(table).items()):
        checksums[day or ""] = zlib.crc32(folder.encode(), checksums.get(day or "", 0))
    return checksums


def find_changed_days(
    snapshot: Snapshot, table: Table, previous_checksums: Mapping[str, int]
) -> set[str] | None:
    """Return the days whose checksums changed, or None (all days) if unpartitioned data was added or removed."""
    changed_days = {
        day
        for day, _ in compute_day_checksums(snapshot, table).items()
        ^ previous_checksums.items()
    }
    return None if "" in changed_days else changed_days


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return recorded_events(open_tables(spark, data_dir, LEDGER, optional=[ARCHIVE]))


def read_scenarios(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled scenario cases and their history."""
    return read_table(spark, data_dir, SCENARIO_CASES), read_table(
        spark, data_dir, SCENARIO_HISTORY
    )


def read_probes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the probe events that benchmark runs sent and those they later observed in the ledger."""
    return read_table(spark, data_dir, PROBE_SENDS), read_table(
        spark, data_dir, PROBE_SIGHTINGS
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained messages with enough partitions to decode them on all cores.

    Decoding costs far more than reading, and a table with few files may have too few row groups to parallelize.
    Only such small tables are repartitioned; large ones are decoded without a shuffle.
    """
    snapshot = open_tables(spark, data_dir, MESSAGES)
    cores = spark.sparkContext.defaultParallelism
    sizes = [SharedPath(spark, folder).size() for folder in snapshot.folders(MESSAGES)]
    if (
        sum(size.files for size in sizes) < cores
        and sum(size.bytes for size in sizes) < cores * BYTES_PER_TASK
    ):
        return snapshot.read(MESSAGES).repartition(cores, "message_id")
    return snapshot.read(MESSAGES)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table from a plain directory, with no ordering guarantee.

    By default a micro-batch has one input split per core, regardless of table size. A file never spans batches.
    """
    path = _table_path(spark, data_dir, table)
    if not path.exists():
        raise FileNotFoundError(f"{data_dir} has no {table.name}.parquet to stream")
    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism * BYTES_PER_TASK
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}}}.parquet")


@contextmanager
def replayed_messages(
    spark: SparkSession, data_dir: str, batch_rows: int | None = None
) -> Iterator[FileTopic]:
    """Yield a temporary topic that replays all retained messages in ``data_dir`` in order."""
    with temporary_topic(spark) as topic:
        yield topic.publish(read_table(spark, data_dir, MESSAGES), batch_rows)


class Workspace:
    """Isolated paths in the shared scratch directory, so that a job can write without modifying its input."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = new_scratch_path(spark, prefix)
        self.checkpoint = f"{self.root}/checkpoint"
        self.reports = f"{self.root}/reports"
        self.store = Store(spark, f"{self.root}/store")

    def starting_from(self, data_dir: str, *tables: Table) -> "Workspace":
        """Seed the store with ``tables`` from ``data_dir``. Including the ledger also includes its archive."""
        archive = [ARCHIVE] if LEDGER in tables else []
        self.store.adopt(
            open_tables(self.spark, data_dir, *tables, optional=archive),
            *tables,
            *archive,
        )
        return self
