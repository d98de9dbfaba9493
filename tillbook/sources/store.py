"""A Parquet table store with atomic multi-table commits.

Spark writes to new directories that readers cannot see yet. A single rename then publishes a versioned manifest,
which lists the current directories of the tables in a commit group. Readers use the latest manifest, so they never
see a partial commit. Concurrency control is optimistic: a commit fails if another writer has already published
that version of the group. Published data is never deleted or overwritten.

The file system must support atomic directory renames, as HDFS and POSIX file systems do.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import COMPRESSION_OPTIONS
from tillbook.sources.tables import Table

# Data file column that holds the 64-bit hash of the table's key.
KEY_HASH = "key_hash"

_MANIFEST = "manifest.json"

# Maps each of a table's directories to its ISO partition date, or None if it is unpartitioned.
Folders = Mapping[str, str | None]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed to the same group first. None of this transaction is committed."""


def _prune_folders(folders: Folders, days: Collection[str] | None) -> list[str]:
    return [
        folder
        for folder, day in folders.items()
        if days is None or day is None or day in days
    ]


def read_paths(spark: SparkSession, table: Table, paths: Collection[str]) -> DataFrame:
    """Read the given directories or files with the table's schema."""
    return (
        spark.read.schema(table.schema).parquet(*paths) if paths else table.empty(spark)
    )


def collect_partition_dates(table: Table, df: DataFrame) -> set[str]:
    """Return the partition dates of ``df`` in ``table``. Only one value per day is collected to the driver."""
    return {
        row[0] for row in df.select(table.day().cast("string")).distinct().collect()
    }


@dataclass(frozen=True)
class Manifest:
    """The state of a commit group at one version. ``marks`` are small metadata values committed with the data."""

    version: int = 0
    writer: str = ""
    tables: Mapping[str, Folders] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """A view of the tables as of each group's latest commit."""

    spark: SparkSession
    groups: Mapping[str, Manifest]

    @property
    def version(self) -> int:
        """The total number of commits across all groups."""
        return sum(manifest.version for manifest in self.groups.values())

    @property
    def tables(self) -> dict[str, Folders]:
        return {
            name: folders
            for manifest in self.groups.values()
            for name, folders in manifest.tables.items()
        }

    @property
    def marks(self) -> dict:
        return {
            name: value
            for manifest in self.groups.values()
            for name, value in manifest.marks.items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def folders(self, table: Table) -> Folders:
        return self.tables.get(table.name, {})

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        If ``days`` is given, other date partitions are pruned before file listing. Adopted directories
        are not partitioned by day, so they may still return rows for other dates.
        """
        return read_paths(self.spark, table, _prune_folders(self.folders(table), days))


class Transaction:
    """Staged changes to one commit group on top of the ``base`` snapshot, invisible to readers until committed."""

    def __init__(self, base: Snapshot, root: SharedPath):
        self.base = base
        self.id = uuid.uuid4().hex
        self.group: str | None = None
        self.marks: dict[str, object] = {}
        self._tables: dict[str, Folders] = {}
        self._root = root

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return a DataFrame backed by the written files."""
        return self._write(table, df, in_place_of=set())

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Replace all rows of ``read(table, days)`` with ``df`` and return a DataFrame backed by the written files."""
        return self._write(
            table, df, set(_prune_folders(self.result().folders(table), days))
        )

    def assign(self, table: Table, folders: Folders) -> None:
        """Point a table at a set of existing directories."""
        if self.group not in (None, table.commit_group):
            raise ValueError(
                f"{table.name} cannot change together with the tables of {self.group}"
            )
        self.group, self._tables[table.name] = table.commit_group, folders

    def result(self) -> Snapshot:
        """Return the ``base`` snapshot with the staged changes applied."""
        old = self.base.groups.get(self.group, Manifest())
        new = Manifest(
            old.version + 1,
            self.id,
            {**old.tables, **self._tables},
            {**old.marks, **self.marks},
        )
        if self.group is None or (new.tables, new.marks) == (old.tables, old.marks):
            return self.base
        return Snapshot(self.base.spark, {**self.base.groups, self.group: new})

    def _write(self, table: Table, df: DataFrame, in_place_of: set[str]) -> DataFrame:
        output_dir = (
            self._root
            / f"data/{table.name}/{self.base.version + 1:010}-{uuid.uuid4().hex}"
        )
        df = table.conform(df)
        if table.key:
            df = df.withColumn(KEY_HASH, xxhash64(table.key))
        if table.day is None:
            df.write.options(**COMPRESSION_OPTIONS).parquet(str(output_dir))
            new_dirs = {str(output_dir): None}
        else:
            # Rebalancing coalesces a small day partition into one file and splits a skewed one across tasks.
            rebalanced_df = df.withColumn("day", table.day()).hint("rebalance", "day")
            rebalanced_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
                "day"
            ).parquet(str(output_dir))
            new_dirs = {
                f"{output_dir}/{name}": name.removeprefix("day=")
                for name in output_dir.names()
            }
        retained_dirs = {
            path: day
            for path, day in self.result().folders(table).items()
            if path not in in_place_of
        }
        self.assign(table, {**retained_dirs, **new_dirs})
        return read_paths(self.base.spark, table, new_dirs)


class Store:
    """The tables under one location. Commit groups are independent, and each supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self._manifests = self.root / "manifests"
        self._seen: dict[str, Manifest] = {}

    def adopt(self, source: Snapshot, *tables: Table) -> "Store":
        """Shallow-clone ``tables`` from ``source``, skipping any that the store already has.

        The source files are referenced, not copied, so they must stay in place. They are never modified.
        """
        for group in {table.commit_group for table in tables}:
            with self.transaction() as txn:
                for table in tables:
                    if (
                        table.commit_group == group
                        and source.has(table)
                        and not txn.base.has(table)
                    ):
                        txn.assign(table, source.folders(table))
        return self

    def snapshot(self) -> Snapshot:
        groups = {}
        for group in self._manifests.names():
            cached = self._seen.get(group, Manifest())
            latest_version = (self._manifests / group).last_number(
                at_least=cached.version
            )
            groups[group] = (
                cached
                if latest_version == cached.version
                else self._manifest(group, latest_version)
            )
        self._seen = groups
        return Snapshot(self.spark, groups)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises or makes no changes."""
        txn = Transaction(self.snapshot(), self.root)
        yield txn
        if txn.result() is not txn.base:
            self.commit(txn)

    def commit(self, txn: Transaction) -> None:
        """Commit ``txn``. On conflict, its draft moves inside the existing version's directory and is never read."""
        manifest = txn.result().groups[txn.group]
        versions_dir = self._manifests / txn.group
        draft_dir = versions_dir / f"_draft-{txn.id}"
        (draft_dir / _MANIFEST).create(json.dumps(asdict(manifest), indent=1))
        draft_dir.rename(versions_dir.numbered(manifest.version))
        if self._manifest(txn.group, manifest.version).writer != txn.id:
            raise ConcurrentWriteError(
                f"{txn.group} in {self.root} was changed by another writer"
            )

    def _manifest(self, group: str, version: int) -> Manifest:
        return Manifest(
            **json.loads(
                ((self._manifests / group).numbered(version) / _MANIFEST).read_text()
            )
        )
