"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance ``d`` agree on at least three of ``d + 3`` blocks. Every combination of
three blocks is therefore a join key, 38 or 39 bits wide at distance two, which keeps random collisions
rare among tens of billions of documents. Fingerprints are deduplicated before the search. An oversized bucket
is never self-joined: the bits on which its members may differ are recursively split into blocks,
by the same argument, until every bucket is small. No matching pair is missed.
"""

import itertools
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    struct,
)

from tillbook.llm import documents as docs
from tillbook.llm import xxh64
from tillbook.llm.arrays import lengths_to_bounds, bounds_to_sequence_ids, concat_ranges
from tillbook.llm.components import connected_components
from tillbook.llm.shuffles import Materializer, interim_tables, join_group_stats
from tillbook.llm.texts import NOT_WHITESPACE, Texts
from tillbook.sources.scratch import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
KEY_BLOCKS = 3
MAX_BUCKET = 32

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined shingle, and the bounds of each text's hashes."""
    words = texts.words()
    codes = texts.codes.copy()
    keep_mask = texts.marks(NOT_WHITESPACE).copy()
    codes[words.ends], keep_mask[words.ends] = ord(" "), True
    joined = codes[keep_mask].tobytes()
    word_starts = lengths_to_bounds(words.ends - words.starts + 1)

    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    return xxh64.hash_spans(joined, starts, ends, HASH_SEED), lengths_to_bounds(counts)


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> dict:
    hashes, bounds = _hash_shingles(Texts.of(batch["text"]).lowered(), shingle_words)
    histogram_starts = bounds_to_sequence_ids(bounds) * 256
    bit_counts = [
        np.bincount(histogram_starts + byte, minlength=batch.num_rows * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(bounds)[:, None]
    return {
        "key": batch["key"],
        "fingerprint": np.packbits(majority, bitorder="little").view("<i8"),
    }


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``key`` and 64-bit SimHash ``fingerprint`` of every row.

    Words are delimited by ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in over half of the
    shingle hashes, counting duplicates. A text with too few words forms one shingle; a text with no words gets zero.
    """
    keyed_texts = documents.select(docs.key(), docs.text())
    return docs.map_texts(
        keyed_texts,
        partial(_fingerprint_batch, shingle_words=shingle_words),
        f"{docs.KEY_SCHEMA}, fingerprint bigint",
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` such that near duplicates that agree on it also agree on at least one extension."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = min(max_distance + KEY_BLOCKS, len(unmasked_bits))
    blocks = [sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]
    ignored_bits = np.array(
        [sum(subset) for subset in itertools.combinations(blocks, max_distance)],
        np.uint64,
    )
    return (~ignored_bits).view(np.int64).tolist()


def _assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one row per mask, with the masked value in ``bits``."""
    exploded = members.select(
        explode(masks.cast("array<bigint>")).alias("mask"), "fingerprint"
    )
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _refine_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Split buckets with refined masks. The distance alone bounds the number of masks, to a thousand for two bits."""
    mask_lookup = pa.table(
        {"mask": masks, "finer": [_refine_mask(mask, max_distance) for mask in masks]}
    )
    return _assign_buckets(
        members.join(
            broadcast(members.sparkSession.createDataFrame(mask_lookup)), "mask"
        ),
        col("finer"),
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    materialize: Materializer,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return all pairs ``a < b`` within ``max_distance`` bits. ``fingerprints`` must be distinct and materialized."""
    bucket_keys = ["mask", "bits"]
    is_oversized = col("n_rows") > max(max_bucket_size, 2**max_distance)
    is_near_duplicate = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    members = _assign_buckets(fingerprints, lit(_refine_mask(0, max_distance)))
    pair_dfs = []
    while True:
        bucket_sizes = materialize(
            members.groupBy(*bucket_keys)
            .agg(count("*").alias("n_rows"))
            .filter(col("n_rows") > 1)
        )
        candidates = materialize(join_group_stats(members, bucket_sizes, bucket_keys))
        left, right = (
            candidates.filter(~is_oversized).select(
                *bucket_keys, col("fingerprint").alias(side)
            )
            for side in "ab"
        )
        pair_dfs.append(
            left.join(right, bucket_keys)
            .filter((col("a") < col("b")) & is_near_duplicate)
            .select("a", "b")
        )
        masks = [
            row.mask
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            return reduce(DataFrame.union, pair_dfs).distinct()
        members = _refine_buckets(
            candidates.filter(is_oversized), masks, max_distance
        ).distinct()


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative in ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingles need at least one word, and the distance must lie between 0 and 63 bits"
        )
    with interim_tables(documents.sparkSession) as materialize:
        doc_fingerprints = materialize(compute_fingerprints(documents, shingle_words))
        sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
        fingerprints = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                count("*").alias("n_rows"), F.min(sort_key).alias("first")
            )
        )
        components = connected_components(
            materialize(
                find_near_duplicate_pairs(fingerprints, materialize, max_distance)
            ),
            materialize,
        )
        members = materialize(
            fingerprints.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        groups = materialize(
            members.groupBy("leader").agg(
                count("*").alias("n_rows"), F.min("first").alias("of_group")
            )
        )
        assignments = join_group_stats(
            members.select("leader", "fingerprint"), groups, ["leader"]
        )
        representatives = fingerprints.join(
            assignments.select("fingerprint", "of_group"), "fingerprint", "left"
        ).select(
            "fingerprint", "n_rows", coalesce("of_group", "first")["key"].alias("first")
        )
        return checkpoint_dataframe(
            join_group_stats(
                doc_fingerprints, materialize(representatives), ["fingerprint"]
            ).drop("n_rows")
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within ``max_distance`` bits are linked, and links are followed transitively. Texts without words
    have fingerprint zero and are linked normally. Duplicate rows and ids each get a result. A row with a null id
    can still link other rows, and its ``component_id`` is null only if every id in its component is null.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest id (nulls last)."""
    representatives = _assign_groups(documents, shingle_words, max_distance).filter(
        col("key") == col("first")
    )
    return (
        docs.deduplicate_by_key(docs.with_document_key(documents), "key")
        .join(representatives.select("key").distinct(), "key")
        .select("row.*")
    )
