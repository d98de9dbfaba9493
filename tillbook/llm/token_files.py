"""Store a corpus as token ids in compressed binary files that support random access.

Each task streams its partition of the sorted documents into one file. All integers are little-endian:

    blocks            patched blocks of the concatenated token ids of all documents
    block starts      8 bytes per block, plus a final end offset
    document starts   8 bytes per document, plus a final end offset, measured in tokens
    document ids      8 bytes per document
    null mask         1 byte per document, 1 where the id is null
    footer            block count and document count (8 bytes each), then the magic bytes TOKPFOR1

Each task attempt writes to a unique file name. Only files from successful attempts are listed in the folder's
``manifest``, a Parquet table committed by Spark, so partial output from a lost executor is never read.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from tillbook.llm import documents as docs
from tillbook.llm.arrays import lengths_to_bounds, to_list_array
from tillbook.llm.documents import SLICE_BYTES, iter_text_slices
from tillbook.llm.patched_blocks import BLOCK_SIZE, PERCENTILE, pack, unpack
from tillbook.llm.shuffles import with_offsets
from tillbook.llm.tokenizing import Encoder
from tillbook.sources.files import SharedPath

MAGIC = b"TOKPFOR1"
TOKENS_PER_READ = 1 << 19

_FOOTER_FORMAT = "<qq8s"
_MANIFEST_SCHEMA = "part bigint, file string, n_documents bigint, n_tokens bigint"
_FILES_PER_BUCKET = 1024


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe=":/@") if ":/" in uri else uri
    )


class TokenFile:
    """Random-access reader for an open token file. Document ``i`` spans tokens ``starts[i]:starts[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if (
            footer_start < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, file.read_at(file.size() - footer_start, footer_start)
        )
        n_entries = n_blocks + 2 * n_documents + 2
        index = file.read_at(
            8 * n_entries + n_documents, footer_start - 8 * n_entries - n_documents
        )
        tables = np.split(
            np.frombuffer(index, "<i8", n_entries),
            [n_blocks + 1, n_entries - n_documents],
        )
        self._block_starts, self.starts, doc_ids = tables
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_entries)
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        block_offsets = self._block_starts[
            start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1
        ]
        ids = unpack(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.diff(block_offsets),
        )
        return ids[start % BLOCK_SIZE :][: end - start].astype("<u4", copy=False)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    slices = iter_text_slices(batches, 2 * SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06}-{uuid.uuid4().hex}.tokens"
    file_system, path = _resolve_uri(f"{folder}/{name}")
    block_sizes, lengths, doc_ids, buffered_ids = [], [], [], np.zeros(0, np.uint32)
    with file_system.open_output_stream(path, compression=None) as file:

        def write_blocks(ids: np.ndarray) -> None:
            packed, sizes = pack(ids, percentile)
            file.write(packed)
            block_sizes.append(sizes)

        for batch in itertools.chain([first_slice], slices):
            tokens = encoder.encode(batch["text"])
            ids = np.concatenate(
                [buffered_ids, np.insert(tokens.ids, tokens.bounds[1:], end_id)]
            )
            full_blocks, buffered_ids = np.split(
                ids, [len(ids) - len(ids) % BLOCK_SIZE]
            )
            write_blocks(full_blocks)
            lengths.append(np.diff(tokens.bounds) + 1)
            doc_ids += batch["doc_id"].to_pylist()
        write_blocks(buffered_ids)

        block_starts = lengths_to_bounds(np.concatenate(block_sizes))
        doc_starts = lengths_to_bounds(np.concatenate(lengths))
        for values in (block_starts, doc_starts, [doc_id or 0 for doc_id in doc_ids]):
            file.write(np.asarray(values, "<i8").tobytes())
        file.write(bytes(doc_id is None for doc_id in doc_ids))
        file.write(
            struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(doc_ids), MAGIC)
        )
    yield pa.record_batch(
        {
            "part": [partition_id],
            "file": [name],
            "n_documents": [len(doc_ids)],
            "n_tokens": doc_starts[-1:],
        }
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    order: Sequence[Column] = (),
    percentile: float = PERCENTILE,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``folder`` on shared storage.

    Rows are sorted by ``order``, defaulting to ascending ``doc_id`` with nulls last and ties broken by text hash.
    Duplicate rows are kept, and a null or empty text produces only ``end_id``. Each file holds one shuffle
    partition. The folder may be on any file system supported by both Spark and Arrow.
    """
    target = SharedPath(documents.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} holds token files already")
    target.make_folder()
    order = order or [
        col("doc_id").isNull(),
        col("doc_id").cast("bigint"),
        docs.key()["text_hash"],
    ]
    sort_keys = {f"place_{index}": column for index, column in enumerate(order)}
    input_df = documents.select(
        docs.doc_id(),
        "text",
        *(column.alias(name) for name, column in sort_keys.items()),
    )
    writer = partial(
        _write_partition,
        folder=str(target),
        encoder=encoder,
        end_id=end_id,
        percentile=percentile,
    )
    manifest = (
        input_df.orderBy(*sort_keys)
        .select("doc_id", docs.text())
        .mapInArrow(writer, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{target}/manifest")


def _read_documents(
    token_file: TokenFile, entry: dict, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(token_file.starts[:-1] // TOKENS_PER_READ, prepend=-1)
    )
    for first_doc, end_doc in zip(
        batch_starts, [*batch_starts[1:], len(token_file.doc_ids)]
    ):
        starts = token_file.starts[first_doc : end_doc + 1]
        ids, bounds = token_file.read(starts[0], starts[-1]), starts - starts[0]
        columns = {
            "doc_id": token_file.doc_ids[first_doc:end_doc],
            "start": entry["offset"] + starts[:-1],
            "n_tokens": np.diff(starts),
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in itertools.pairwise(bounds.tolist())
            ],
        }
        yield pa.record_batch(
            columns
            | ({"ids": to_list_array(ids.astype(np.int64), bounds)} if with_ids else {})
        )


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            file_system, path = _resolve_uri(f"{folder}/{entry['file']}")
            with file_system.open_input_file(path) as file:
                yield from _read_documents(TokenFile(file), entry, with_ids)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode token files into one row per document, reading roughly one file per task.

    The columns are ``doc_id``; ``start``, the token offset within the corpus; ``n_tokens``, including the end id;
    ``ids_crc32``, a checksum of the ids as little-endian 32-bit integers; and ``ids`` if ``with_ids`` is set.
    """
    folder = str(SharedPath(spark, folder))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    bucketed = manifest.withColumn("bucket", floor(col("part") / _FILES_PER_BUCKET))
    files = with_offsets(bucketed, [], "bucket", ["part"], "n_tokens").repartition(
        max(manifest.count(), 1)
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids
    )
    return files.mapInArrow(
        partial(_read_partition, folder=folder, with_ids=with_ids), schema
    )
