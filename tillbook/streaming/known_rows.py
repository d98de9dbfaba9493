"""Look up the target table's existing rows for each micro-batch's ids, so that a stream can deduplicate.

Ids are random, so no sort order allows much data skipping. A stream that keeps up with its source looks up each
batch in the table's narrow index. For a backlog, that cost would be quadratic in the backlog's size, so the backlog
is joined to the table once and the matches are partitioned by the slice that will need them. The same pass finds
the ids that earlier slices will have inserted by then. Each batch reads only its own matches.

This prefetch shuffles only the hashes of the ids mentioned in the payloads. Content is shuffled only for matching
ids, and messages are decoded ahead of their batch only if their id appears in multiple slices.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, nullif, struct, xxhash64

from tillbook.operators import joins
from tillbook.operators.decode import filter_matching_mentioned_id, with_mentioned_ids
from tillbook.operators.identity import delivery_order
from tillbook.sources.lookup import stored_matches
from tillbook.sources.scratch import COMPRESSION_OPTIONS, cached, temporary_folder
from tillbook.sources.store import Snapshot, Transaction, read_paths
from tillbook.sources.tables import Table
from tillbook.sources.topic import SliceStream, Source, slice_number

# Prefetching adds two scans of the backlog, which is not worthwhile for this many batches or fewer.
MAX_SEPARATE_LOOKUPS = 3

# Sentinel slice number for rows that were already stored before the first slice.
_STORED_SLICE = 0


class DeduplicationLookup:
    """Looks up existing rows for a single stream that appends the first delivery of each candidate id to ``table``.

    ``candidates`` maps messages to the orders eligible for storage, and ``columns`` are returned along with the id.
    Without a ``source``, each batch is looked up separately.
    """

    def __init__(
        self,
        table: Table,
        candidates: Callable[[DataFrame], DataFrame],
        columns: Sequence[str] = (),
        source: Source | None = None,
    ):
        self._table = table
        self._candidates = candidates
        self._columns = [table.key, *columns]
        self._stream = source if isinstance(source, SliceStream) else None
        self._matches = Table(
            "matches",
            {**{name: table.fields[name] for name in self._columns}, "since": "bigint"},
        )
        self._folders: dict[int, str] = {}
        self._covered_until = 0
        self._last_change: Transaction | None = None
        self._files = ExitStack()

    def of_batch(
        self, txn: Transaction, orders: DataFrame, order_count: int
    ) -> DataFrame:
        """Return a superset of the rows in ``txn.base`` whose ids match the current batch's candidate ``orders``."""
        previous_txn, self._last_change = self._last_change, txn
        if previous_txn and previous_txn.result().folders(
            self._table
        ) != txn.base.folders(self._table):
            self.close()
        if self._stream and self._stream.current[-1] > self._covered_until:
            self.close()
            backlog = self._stream.topic.slices(self._stream.current[0])
            if (
                len(backlog) > MAX_SEPARATE_LOOKUPS * self._stream.slices_per_batch
                or order_count > joins.MAX_BROADCAST_KEYS
            ):
                self._look_ahead(txn.base, backlog)
        if not self._covered_until:
            return stored_matches(txn.base, self._table, orders, order_count).select(
                *self._columns
            )

        current_slices = self._stream.current
        folders = [
            self._folders[slice_id]
            for slice_id in current_slices
            if slice_id in self._folders
        ]
        matches = (
            read_paths(txn.base.spark, self._matches, folders)
            .filter(col("since") < current_slices[0])
            .drop("since")
        )
        return matches.distinct() if len(current_slices) > 1 else matches

    def close(self) -> None:
        """Discard the prefetched matches when the stream ends or passes them, or another writer modifies the table."""
        self._covered_until = 0
        self._files.close()

    def _look_ahead(self, snapshot: Snapshot, backlog: list[int]) -> None:
        """Prefetch the backlog's matches and write them partitioned by slice.

        Each id's content and the slice that inserts it (``since``) are written for every later slice containing the id.
        """
        messages = self._stream.topic.read_slices(backlog).withColumn(
            "slice", slice_number()
        )
        mentions = with_mentioned_ids(messages)
        key = self._table.key
        id_hash = col("hash")
        folder = self._files.enter_context(temporary_folder(snapshot.spark)) / "matches"
        with cached(
            mentions.select(
                xxhash64("mentioned_id").alias("hash"), "slice", "message_id"
            )
        ) as message_hashes:
            slice_hashes = message_hashes.drop("message_id")
            existing_rows = stored_matches(
                snapshot,
                self._table,
                mentions.select(col("mentioned_id").alias(key)),
                slice_hashes.count(),
            )
            existing_rows = existing_rows.select(
                *self._columns, lit(_STORED_SLICE).cast("bigint").alias("since")
            )
            with cached(
                _find_duplicate_hashes(
                    slice_hashes.union(existing_rows.select(xxhash64(key), "since"))
                )
            ) as duplicates:
                duplicate_filter, resent_filter = (
                    joins.build_bitmap_filter(hashes, id_hash)
                    for hashes in (duplicates, duplicates.filter("is_resent"))
                )
                pending_rows = self._added(
                    _find_id_mentions(
                        messages,
                        joins.apply_bitmap_filter(
                            message_hashes, id_hash, resent_filter
                        ),
                    ),
                    existing_rows,
                    resent_filter,
                )
                lookup_rows = joins.apply_bitmap_filter(
                    existing_rows, xxhash64(key), duplicate_filter
                ).unionByName(pending_rows)
                matches = lookup_rows.join(
                    joins.apply_bitmap_filter(
                        slice_hashes, id_hash, duplicate_filter
                    ).distinct(),
                    xxhash64(key) == id_hash,
                )
                prior_matches = (
                    matches.filter("since < slice")
                    .drop("hash")
                    .hint("rebalance", "slice")
                )
                prior_matches.write.options(**COMPRESSION_OPTIONS).partitionBy(
                    "slice"
                ).parquet(str(folder))
        self._folders = {
            int(name.removeprefix("slice=")): f"{folder}/{name}"
            for name in folder.names()
        }
        self._covered_until = backlog[-1]

    def _added(
        self, mentions: DataFrame, existing_rows: DataFrame, bitmap_filter: DataFrame
    ) -> DataFrame:
        """Return the rows the backlog will insert for ids in ``bitmap_filter``, with the inserting slice as ``since``."""
        key = self._table.key
        orders = filter_matching_mentioned_id(
            self._candidates(
                joins.apply_bitmap_filter(
                    mentions, xxhash64("mentioned_id"), bitmap_filter
                )
            )
        )
        earliest = min_by(
            struct(*self._columns, col("slice").alias("since")),
            struct("slice", delivery_order()),
        )
        first_deliveries = (
            orders.groupBy(key).agg(earliest.alias("first")).select("first.*")
        )
        return first_deliveries.join(
            joins.apply_bitmap_filter(
                existing_rows.select(key), xxhash64(key), bitmap_filter
            ),
            key,
            "left_anti",
        )


def _find_id_mentions(messages: DataFrame, message_ids: DataFrame) -> DataFrame:
    """Extract the mentioned ids from at least the messages in ``message_ids``. A bitmap filter skips most others."""
    message_id_hash = xxhash64("message_id")
    return with_mentioned_ids(
        joins.apply_bitmap_filter(
            messages,
            message_id_hash,
            joins.build_bitmap_filter(message_ids, message_id_hash),
        )
    )


def _find_duplicate_hashes(occurrences: DataFrame) -> DataFrame:
    """Return each ``hash`` that a slice shares with the table or another slice. ``is_resent`` marks the latter."""
    last_slice = F.max("slice")
    first_backlog_slice = F.min(nullif("slice", lit(_STORED_SLICE)))
    flags = (F.min("slice") < last_slice).alias("recurs"), (
        first_backlog_slice < last_slice
    ).alias("is_resent")
    return occurrences.groupBy("hash").agg(*flags).filter("recurs").drop("recurs")
