"""Find the first document containing each hash at scale, without creating one row per hash.

Hashes arrive in *chunks*, which are rows of packed arrays. Each chunk pre-aggregates its hashes and partitions them
into buckets, Spark aggregates by bucket, and the totals are joined back. This avoids skew: even the most frequent hash
adds only one entry per chunk to its bucket. The bucket count scales with the hash count, so buckets stay small.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import (
    lengths_to_bounds,
    unique_with_inverse,
    to_binary_array,
    run_bounds,
    from_binary_array,
)
from tillbook.llm.shuffles import Materializer

CHUNK_SCHEMA = "size int, hashes binary, doc_ids binary, positions binary"

# Per-hash stats: max position in the first document, that document's id, total count, and whether other documents share it.
HOLDERS_DTYPE = np.dtype(
    [("position", "<i4"), ("source_id", "<i8"), ("n_rows", "<i8"), ("is_shared", "?")]
)

_HASHES_PER_BUCKET = 200_000


def encode_chunk(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> dict:
    """Encode one ``CHUNK_SCHEMA`` row. Document ids are run-length encoded, and positions are omitted if all zero."""
    bounds = run_bounds(doc_ids)
    return {
        "size": [len(hashes)],
        "hashes": to_binary_array(hashes),
        "doc_ids": to_binary_array(np.append(doc_ids[bounds[:-1]], np.diff(bounds))),
        "positions": to_binary_array(
            positions.astype(np.int32) if positions.any() else np.zeros(0, np.int32)
        ),
    }


def decode_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a row produced by ``encode_chunk`` into its hashes, document ids and positions."""
    hashes = from_binary_array(chunk["hashes"])[0]
    positions = from_binary_array(chunk["positions"], np.int32)[0]
    doc_ids = np.repeat(*from_binary_array(chunk["doc_ids"])[0].reshape(2, -1))
    return (
        hashes,
        doc_ids,
        positions if len(positions) else np.zeros(len(hashes), np.int32),
    )


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each large row of ``df`` as a single-row batch, producing the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(row_idx, 1)), arrow_schema
                )

    return df.mapInArrow(map_batches, schema)


def _merge_holders(
    group_ids: np.ndarray, n_groups: int, holders: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Aggregate ``holders`` by ``group_ids`` into one ``HOLDERS_DTYPE`` record per distinct hash."""
    doc_ids = np.ascontiguousarray(holders["source_id"])
    int32_min = np.int32(np.iinfo(np.int32).min)
    first_ids = np.full(n_groups, np.iinfo(np.int64).max)
    positions = np.full(n_groups, int32_min)
    np.minimum.at(first_ids, group_ids, doc_ids)
    is_first = doc_ids == first_ids.take(group_ids)
    np.maximum.at(
        positions, group_ids, np.where(is_first, holders["position"], int32_min)
    )
    merged = np.zeros(n_groups, HOLDERS_DTYPE)
    merged["source_id"], merged["position"] = first_ids, positions
    merged["n_rows"] = np.bincount(group_ids, holders["n_rows"], n_groups)
    merged["is_shared"][group_ids[holders["is_shared"] | ~is_first]] = True
    return merged


def _partition_by_bucket(chunk: pa.RecordBatch, n_buckets: int) -> dict:
    """Pre-aggregate a chunk's stats by hash and range-partition the distinct hashes into buckets."""
    hashes, doc_ids, positions = decode_chunk(chunk)
    occurrences = {
        "position": positions,
        "source_id": doc_ids,
        "n_rows": np.ones(len(hashes)),
        "is_shared": np.False_,
    }
    unique_hashes, group_ids = unique_with_inverse(hashes.view(np.uint64))
    buckets = ((unique_hashes >> 32) * n_buckets >> 32).view(np.int64)
    bounds = run_bounds(buckets)
    return {
        "bucket": buckets[bounds[:-1]],
        "chunk": chunk["chunk"].to_numpy().repeat(len(bounds) - 1),
        "hashes": to_binary_array(unique_hashes, bounds),
        "holders": to_binary_array(
            _merge_holders(group_ids, len(unique_hashes), occurrences), bounds
        ),
    }


def _resolve_shared_hashes(parts: pa.Table) -> pa.Table:
    """For each part of a bucket, flag the shared hashes and return their stats aggregated across all chunks."""
    hashes, bounds = from_binary_array(parts["hashes"].combine_chunks())
    unique_hashes, group_ids = unique_with_inverse(hashes)
    merged = _merge_holders(
        group_ids,
        len(unique_hashes),
        from_binary_array(parts["holders"].combine_chunks(), HOLDERS_DTYPE)[0],
    )
    is_shared = merged["is_shared"].take(group_ids)
    shared_indices = np.flatnonzero(is_shared)
    holders = to_binary_array(
        merged.take(group_ids[shared_indices]), shared_indices.searchsorted(bounds)
    )
    columns = {"holders": holders, "is_shared": to_binary_array(is_shared, bounds)}
    return pa.table({"bucket": parts["bucket"], "chunk": parts["chunk"], **columns})


def map_with_holders(
    chunks_df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Mapping],
    schema: str,
    materialize: Materializer,
) -> DataFrame:
    """Apply ``func`` to each chunk and its per-hash ``HOLDERS_DTYPE`` records, producing the columns of ``schema``.

    ``chunks_df`` must come from ``materialize_chunks``. A hash found in only one document gets an all-zero record.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_chunk(chunk_table: pa.Table, totals: pa.Table) -> pa.Table:
        if not totals.num_rows:
            return arrow_schema.empty_table()
        [chunk], totals = chunk_table.to_batches(), totals.sort_by("bucket")
        is_shared = from_binary_array(totals["is_shared"].combine_chunks(), bool)[0]
        shared_bytes = from_binary_array(totals["holders"].combine_chunks(), np.uint8)[
            0
        ]
        holders = np.append(
            np.zeros(HOLDERS_DTYPE.itemsize, np.uint8), shared_bytes
        ).view(HOLDERS_DTYPE)
        holder_indices = (lengths_to_bounds(is_shared)[1:] * is_shared).take(
            unique_with_inverse(from_binary_array(chunk["hashes"], np.uint64)[0])[1]
        )
        return pa.Table.from_pydict(
            func(chunk, holders.take(holder_indices)), arrow_schema
        )

    n_buckets = (chunks_df.agg(F.sum("size")).first()[0] or 0) // _HASHES_PER_BUCKET + 1
    part_schema = "bucket bigint, chunk bigint, holders binary"
    entries_df = chunks_df.select("chunk", "hashes", "doc_ids", "positions")
    parts_df = map_rows(
        entries_df,
        partial(_partition_by_bucket, n_buckets=n_buckets),
        f"{part_schema}, hashes binary",
    )
    totals_df = materialize(
        parts_df.groupBy("bucket").applyInArrow(
            _resolve_shared_hashes, f"{part_schema}, is_shared binary"
        )
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(totals_df.groupBy("chunk"))
        .applyInArrow(apply_to_chunk, schema)
    )


def materialize_chunks(chunks_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign a unique chunk id to each ``CHUNK_SCHEMA`` row and materialize the result."""
    return materialize(chunks_df.withColumn("chunk", monotonically_increasing_id()))
