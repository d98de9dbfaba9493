"""Shared helpers for document DataFrames: build row keys, process text in batches and filter rows by key."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.shuffles import broadcast_if_small
from tillbook.sources.scratch import checkpoint_dataframe

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_SCHEMA = f"key {_KEY_TYPE}"

# Sized so that the per-word and per-byte arrays of one slice roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def key() -> Column:
    """Return a non-null composite key that distinguishes documents even when ids are null or duplicated.

    Its type must exactly match a stored key's, including nullable fields, or a join would add a cast and a shuffle.
    """
    return (
        struct(doc_id(), xxhash64(col("text").cast("string")))
        .cast(_KEY_TYPE)
        .alias("key")
    )


def with_document_key(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add the document ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return documents.select(key(), struct("*").alias("row"), *extra_columns)


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deterministically keep one ``with_document_key`` row per key. A join on the same keys reuses the shuffle."""
    window = Window.partitionBy(*keys).orderBy(xxhash64(col("row").cast("string")))
    return (
        df.withColumn("copy", row_number().over(window))
        .where(col("copy") == 1)
        .drop("copy")
    )


def exclude_by_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows whose key is in ``excluded_keys``. No text is shuffled if the keys are few enough to broadcast."""
    keys = broadcast_if_small(checkpoint_dataframe(excluded_keys.select("key")))
    return with_document_key(documents).join(keys, "key", "left_anti").select("row.*")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of text each. A single text is never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Map each slice of ``df`` to the ``schema`` columns with ``func``. ``column`` must be non-null text or binary."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_text_slices(batches, column=column):
            yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)

    return df.mapInArrow(map_batches, schema)
