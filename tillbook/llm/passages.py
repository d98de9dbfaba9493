"""Substring deduplication: find passages that exactly or nearly duplicate part of a document with a smaller id.

A *segment* is a run of ``min_words`` words, identified by its start position and tokenized into shingles.

1. For each of several hash functions, compute compact windows: intervals of segments with the same min-hash.
2. Link windows whose min-hash occurs in several documents to the earliest of those documents. A passage shared by a
   million documents therefore produces a million links rather than one per pair.
3. Intersect the intervals of each document's linked windows across the hash functions. Where enough of them
   overlap, extract the shingles as an excerpt.
4. Verify each excerpt by Jaccard similarity against every earlier document that one of its windows links to.
5. The earliest document with a min-hash may contain only part of a passage. So where a later document's segments
   share all their min-hashes but remain unmatched, group the segments of all documents with that min-hash by content
   hash. This guarantees that no exact duplicate is missed.
6. Shingles that occur in an earlier excerpt but are still unmatched are marked ``open``. Verify the runs around them
   against all earlier documents that pass a prefix filter on their rarest shingles, the *probes*. Spark pairs blocks
   of related copies with blocks of sources; individual pairs exist only within the task that compares them.
   Only sources that contain a probe are shuffled, in waves that each use disk space proportional to the corpus.

A near duplicate is found if enough of its min-hashes match its source's, whichever other documents share them. With
two of five required, the chance of a false negative is under 1% for the shortest, least similar passages.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import documents as docs
from tillbook.llm.alignment import (
    SimilarRun,
    find_similar_runs,
    find_similar_runs_for_pairs,
)
from tillbook.llm.arrays import (
    lengths_to_bounds,
    covered_positions,
    fast_isin,
    to_list_array,
    mixed,
    bounds_to_sequence_ids,
    to_binary_array,
    pattern_hashes,
    concat_ranges,
    run_bounds,
    stable_sort_with_indices,
    from_binary_array,
)
from tillbook.llm.compact_windows import compact_windows
from tillbook.llm.documents import iter_text_slices
from tillbook.llm.holders import (
    CHUNK_SCHEMA,
    encode_chunk,
    decode_chunk,
    map_rows,
    map_with_holders,
    materialize_chunks,
)
from tillbook.llm.ordered_runs import (
    SourceIndex,
    find_candidate_chains,
    find_similar_chains,
)
from tillbook.llm.prefix_filter import (
    map_to_first_occurrence,
    may_be_similar,
    select_rarest_probes,
    find_true_spans,
    find_true_spans_by_sequence,
)
from tillbook.llm.shuffles import (
    Materializer,
    broadcast_if_small,
    interim_tables,
    join_group_stats,
    join_with_salted_hot_keys,
)
from tillbook.llm.texts import Texts
from tillbook.sources.scratch import checkpoint_dataframe

_WINDOW_FIELDS = {
    "position": "int",
    "function": "int",
    "back": "int",
    "span": "int",
    "source_id": "bigint",
    "shift": "int",
}
_WINDOWS_SCHEMA = "doc_id bigint, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _WINDOW_FIELDS.items()
)
_LINKS_TYPE = "array<struct<source_id: bigint, shift: int, first: int, last: int>>"
_REGIONS_SCHEMA = (
    "doc_id bigint, regions array<struct<start: int, end: int, "
    f"links: {_LINKS_TYPE}, fully_shared: array<struct<first: int, last: int>>>>"
)
_EXCERPTS_SCHEMA = (
    f"{docs.KEY_SCHEMA}, start int, shingles binary, links {_LINKS_TYPE}, "
    "blocks array<struct<min_hash: bigint, first: int, last: int>>, contents array<binary>"
)
_REPEATS_SCHEMA = (
    "doc_id bigint, text_hash bigint, source_id bigint, shift int, first int, last int"
)
_SPANS_SCHEMA = f"{docs.KEY_SCHEMA}, start int, shingles array<bigint>, content bigint, places array<int>, open binary"
_SPAN_KEY = ["name", "is_copy"]
_PASSAGES_SCHEMA = f"{docs.KEY_SCHEMA}, source_id bigint, start int, end int, source_start int, source_end int, similarity double"

# Sized so that a tile takes about one second to verify.
_PAIRS_PER_TILE = 40_000

# Limit on the shingles in the tiles on disk at any one time, as a multiple of the total across all spans.
_WAVE_FACTOR = 2


@dataclass(frozen=True)
class PassageSearchConfig:
    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hash_functions: int = 5
    min_shared_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_shared_hashes <= self.hash_functions
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and share between one and all of its hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a segment."""
        return self.min_words - self.shingle_words + 1


def _shingles(
    column: pa.Array, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes and each text's start and end offsets into them."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    shingles = pattern_hashes(texts.hashes(words), range(search.shingle_words))
    return shingles, words.bounds[:-1], words.bounds[1:] - search.shingle_words + 1


def _compute_min_hashes(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    function: int,
) -> tuple:
    """Return each compact window's min-hash, hash function index, centre, and first and last segment."""
    hashes = mixed(shingles, function)
    windows = compact_windows(hashes, starts, ends, width)
    first = np.maximum(windows.starts, windows.centres - width + 1)
    last = np.minimum(windows.centres, windows.ends - width)
    return (
        mixed(hashes[windows.centres]),
        np.full(len(first), function),
        windows.centres,
        first,
        last,
    )


def _shape_dtype(search: PassageSearchConfig) -> np.dtype:
    return np.min_scalar_type(max(search.width, search.hash_functions))


def _build_window_chunk(batch: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Encode a batch's window signatures as a chunk, with their ``function``, ``back`` and ``span`` in ``shapes``.

    If a signature repeats within a text, other documents link to only one of its windows. The rest are flagged by
    bitwise inverting their position.
    """
    shingles, starts, ends = _shingles(batch["text"], search)
    windows = [
        _compute_min_hashes(shingles, starts, ends, search.width, function)
        for function in range(search.hash_functions)
    ]
    signatures, functions, centres, first, last = map(np.concatenate, zip(*windows))
    rows = np.searchsorted(starts, centres, "right") - 1
    sorted_keys, order = stable_sort_with_indices(signatures + rows.view(np.uint64))
    positions = centres - starts[rows]
    duplicate_idx = order[1:][sorted_keys[1:] == sorted_keys[:-1]]
    positions[duplicate_idx] = ~positions[duplicate_idx]
    row_order = rows.argsort(kind="stable")
    shapes = np.array([functions, centres - first, last - first], _shape_dtype(search))[
        :, row_order
    ].ravel()
    doc_ids = batch["doc_id"].to_numpy()[rows[row_order]]
    return {
        **encode_chunk(signatures[row_order], doc_ids, positions[row_order]),
        "shapes": to_binary_array(shapes),
    }


def _link_chunk_windows(
    chunk: pa.RecordBatch, holders: np.ndarray, search: PassageSearchConfig
) -> dict:
    """Link each text's windows with a shared signature to the earliest document that has that signature.

    ``source_id`` is that document's id and ``shift`` is the offset to its window, in words. The min-hash at
    ``position`` applies to the segment starting ``back`` words earlier and to the next ``span`` segments.
    """
    shared_idx = np.flatnonzero(holders["is_shared"])
    _, doc_ids, positions = (column[shared_idx] for column in decode_chunk(chunk))
    positions = np.maximum(positions, ~positions)
    bounds = run_bounds(doc_ids)
    shapes = (
        from_binary_array(chunk["shapes"], _shape_dtype(search))[0]
        .reshape(3, -1)[:, shared_idx]
        .astype(np.int32)
    )
    windows = {
        "position": positions,
        **dict(zip(("function", "back", "span"), shapes)),
        "source_id": holders["source_id"][shared_idx],
        "shift": holders["position"][shared_idx] - positions,
    }
    return {
        "doc_id": doc_ids[bounds[:-1]],
        **{name: to_list_array(column, bounds) for name, column in windows.items()},
    }


def _find_linked_windows(
    documents: DataFrame, search: PassageSearchConfig, materialize: Materializer
) -> DataFrame:
    texts = documents.select("doc_id", docs.text())
    chunks = materialize_chunks(
        docs.map_texts(
            texts,
            partial(_build_window_chunk, search=search),
            f"{CHUNK_SCHEMA}, shapes binary",
        ),
        materialize,
    )
    return map_with_holders(
        chunks,
        partial(_link_chunk_windows, search=search),
        _WINDOWS_SCHEMA,
        materialize,
    )


def _assign_interval_groups(
    df: DataFrame, partition_cols: list[str], max_gap: int, group_col: str
) -> DataFrame:
    """Assign the same ``group_col`` id to ``[first, last]`` intervals that are at most ``max_gap`` apart."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("first")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = coalesce(col("first") > prev_max_last + max_gap, lit(True))
    return df.withColumn(group_col, is_group_start).withColumn(
        group_col, count_if(group_col).over(window_spec)
    )


def _group_into_struct_lists(
    group_ids: np.ndarray, output_groups: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Collect the rows of ``fields`` into one list of structs for each group in ``output_groups``.

    The rows' ``group_ids`` must be sorted in ascending order and must all appear in ``output_groups``.
    """
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.append(group_ids.searchsorted(output_groups), len(group_ids)),
    )


def _sweep_regions(documents: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Find the candidate regions in a batch of complete documents sorted by ``doc_id``."""
    doc_ids = documents["doc_id"].to_numpy()[
        documents["position"].value_parent_indices().to_numpy()
    ]
    windows = {name: documents[name].flatten().to_numpy() for name in _WINDOW_FIELDS}
    # Keep documents apart in a single sweep: the high 32 bits index the document, the low 32 the position within it.
    first = (bounds_to_sequence_ids(run_bounds(doc_ids)) << 32) + (
        windows["position"] - windows["back"]
    )
    order = first.argsort()
    functions, spans, source_ids, shifts = (
        windows[name][order] for name in ("function", "span", "source_id", "shift")
    )
    first = first[order]
    last = first + spans
    region_ids = lengths_to_bounds(
        first[1:] > np.maximum.accumulate(last)[:-1] + search.width
    )
    region_offsets = run_bounds(region_ids)[:-1]
    event_idx = run_bounds(first)[1:] - 1
    last_by_function = (
        np.where(functions == function, last, -1)
        for function in range(search.hash_functions)
    )
    max_last = np.array(
        [
            np.maximum.accumulate(function_last)[event_idx]
            for function_last in last_by_function
        ]
    )
    n_overlapping = (max_last >= first[event_idx]).sum(axis=0)
    is_candidate = np.zeros(len(region_offsets), bool)
    is_candidate[region_ids[event_idx[n_overlapping >= search.min_shared_hashes]]] = (
        True
    )
    candidates = np.flatnonzero(is_candidate)
    is_fully_shared = n_overlapping == search.hash_functions
    first, last, shared_idx = (
        first.astype(np.int32),
        last.astype(np.int32),
        event_idx[is_fully_shared],
    )

    linked_idx = np.flatnonzero(is_candidate[region_ids] & (source_ids < doc_ids))
    linked_idx = linked_idx[
        np.lexsort((shifts[linked_idx], source_ids[linked_idx], region_ids[linked_idx]))
    ]
    group_offsets = run_bounds(
        shifts[linked_idx], source_ids[linked_idx], region_ids[linked_idx]
    )[:-1]
    first_idx = linked_idx[group_offsets]
    link_ends = np.maximum.reduceat(last[linked_idx], group_offsets)
    links = {
        "source_id": source_ids[first_idx],
        "shift": shifts[first_idx],
        "first": first[first_idx],
        "last": link_ends,
    }
    fully_shared = {
        "first": first[shared_idx],
        "last": max_last.min(axis=0)[is_fully_shared].astype(np.int32),
    }
    region_fields = {
        "start": first[region_offsets[candidates]],
        "end": np.maximum.reduceat(last, region_offsets)[candidates] + search.width,
        "links": _group_into_struct_lists(region_ids[first_idx], candidates, **links),
        "fully_shared": _group_into_struct_lists(
            region_ids[shared_idx], candidates, **fully_shared
        ),
    }
    candidate_doc_ids = np.unique(doc_ids := doc_ids[region_offsets[candidates]])
    return {
        "doc_id": candidate_doc_ids,
        "regions": _group_into_struct_lists(
            doc_ids, candidate_doc_ids, **region_fields
        ),
    }


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``doc_id`` so that no document is split across batches."""
    pending = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        last_doc_start = doc_ids.searchsorted(doc_ids[-1])
        if last_doc_start or (
            pending and pending[0]["doc_id"][0].as_py() != doc_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_doc_start)])
            pending = []
        pending.append(batch.slice(last_doc_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_candidate_regions(
    windows: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find the regions of each document where the intervals of enough hash functions overlap.

    Each row of ``windows`` holds either a single window or arrays of them. The interval join uses a sweep line: at
    each window's first segment, it checks the furthest interval end so far for every hash function.
    """
    schema = to_arrow_schema(StructType.fromDDL(_REGIONS_SCHEMA))

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in _rebatch_by_document(batches):
            yield pa.RecordBatch.from_pydict(_sweep_regions(documents, search), schema)

    window_arrays = windows.withColumns(
        {
            name: array(name)
            for name, dtype in windows.dtypes
            if _WINDOW_FIELDS.get(name) == dtype
        }
    )
    return (
        window_arrays.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(sweep_partition, _REGIONS_SCHEMA)
    )


def _split_by_min_hash(
    segments: np.ndarray, shingled: tuple, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted segments into consecutive runs with the same min-hash; return the run bounds and min-hashes."""
    signatures, _, _, first, last = _compute_min_hashes(
        *shingled, search.width, function=0
    )
    order = np.argsort(first)
    window_idx = order[np.searchsorted(last[order], segments)]
    run_starts = np.flatnonzero(
        (np.diff(segments, prepend=-2) > 1) | (np.diff(window_idx, prepend=-1) != 0)
    )
    return np.append(run_starts, len(segments)), signatures[
        window_idx[run_starts]
    ].view(np.int64)


def _extract_excerpts(batch: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Extract each region's shingles, its ``blocks`` of fully shared segments, and a content hash per such segment."""
    shingles, starts, ends = shingled = _shingles(batch["text"], search)
    regions = batch["regions"].flatten()
    rows = batch["regions"].value_parent_indices().to_numpy()
    region_starts = np.minimum(
        starts[rows] + regions.field("start").to_numpy(), np.maximum(starts, ends)[rows]
    )
    lengths = np.maximum(
        np.minimum(starts[rows] + regions.field("end").to_numpy(), ends[rows])
        - region_starts,
        0,
    )

    shared = regions.field("fully_shared")
    shared_rows = rows[shared.value_parent_indices().to_numpy()]
    first, last = (
        starts[shared_rows] + shared.flatten().field(name).to_numpy()
        for name in ("first", "last")
    )
    segments = covered_positions(
        first, np.minimum(last, ends[shared_rows] - search.width) + 1
    )
    bounds, min_hashes = _split_by_min_hash(segments, shingled, search)
    first = segments[bounds[:-1]]
    last = segments[bounds[1:] - 1]
    doc_offsets = starts[np.searchsorted(starts, first, "right") - 1]
    blocks = {
        "min_hash": min_hashes,
        "first": np.int32(first - doc_offsets),
        "last": np.int32(last - doc_offsets),
    }
    covering_offsets = [
        *range(0, search.width - 1, search.shingle_words),
        search.width - 1,
    ]
    content_hashes = pattern_hashes(mixed(shingles), covering_offsets)[segments].view(
        np.int64
    )
    region_bounds = np.append(np.searchsorted(first, region_starts), len(first))
    return {
        "key": batch["key"].take(rows),
        "start": regions.field("start"),
        "shingles": to_binary_array(
            shingles[concat_ranges(region_starts, lengths)], lengths_to_bounds(lengths)
        ),
        "links": regions.field("links"),
        "blocks": to_list_array(
            pa.record_batch(blocks).to_struct_array(), region_bounds
        ),
        "contents": to_list_array(
            to_binary_array(content_hashes, bounds), region_bounds
        ),
    }


def _slice_shingles(start: Column, end: Column) -> Column:
    """Slice an excerpt's shingles (eight bytes each) between two document-relative positions."""
    return substring(
        "shingles", (start - col("start")) * 8 + 1, greatest(end - start, lit(0)) * 8
    )


def _iter_sequences(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    return (values[start:end] for start, end in pairwise(bounds.tolist()))


def _verify_links(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, column="sides"):
        first, source_first, shift = (
            batch[name].to_numpy() for name in ("first", "source_first", "shift")
        )
        shingles, pair_bounds = from_binary_array(batch["sides"])
        bounds = np.sort(
            np.append(pair_bounds, pair_bounds[:-1] + batch["own_length"].to_numpy())
        )
        shifts = first + shift - source_first
        if matches := list(
            find_similar_runs_for_pairs(
                shingles, bounds, shifts, search.width, search.min_similarity
            )
        ):
            rows, runs = map(list, zip(*matches))
            *positions, similarity = zip(*runs)
            trailing_words = search.shingle_words - 1
            offsets = np.array(
                [
                    first,
                    first + trailing_words,
                    source_first,
                    source_first + trailing_words,
                ]
            )[:, rows]
            columns = [
                batch["key"].take(rows),
                batch["source_id"].take(rows),
                *np.int32(offsets + positions),
            ]
            yield pa.record_batch(
                [*columns, np.array(similarity)],
                ["key", "source_id", *SimilarRun._fields],
            )


def _find_similar_passages(
    excerpts: DataFrame, search: PassageSearchConfig, materialize: Materializer
) -> DataFrame:
    """Join each link's shingles to its source's, padded to allow for inserted words, and verify their similarity.

    Heavily copied sources are salted to spread their links across tasks, each with a replica of the source's excerpts.
    """
    first = col("first")
    end = col("last") + search.width
    padding = search.width // 2
    links_with_shingles = transform(
        "links",
        lambda link: link.withField(
            "own", _slice_shingles(link["first"], link["last"] + search.width)
        ),
    )
    links = excerpts.select("key", inline(links_with_shingles))
    sources = excerpts.select(col("key.doc_id").alias("source_id"), "start", "shingles")
    linked_source_ids = excerpts.select(explode("links.source_id").alias("source_id"))
    link_counts = materialize(
        linked_source_ids.groupBy("source_id").agg(count("*").alias("n_rows"))
    )
    source_first = greatest(first + col("shift") - padding, col("start"))
    source_end = least(
        end + col("shift") + padding, col("start") + shiftright(length("shingles"), 3)
    )
    pairs = (
        join_with_salted_hot_keys(
            links, sources, "source_id", link_counts, struct("key", "first", "shift")
        )
        .where(source_end - source_first >= search.width)
        .withColumns(
            {
                "source_first": source_first,
                "sides": concat("own", _slice_shingles(source_first, source_end)),
            }
        )
        .withColumn("own_length", shiftright(length("own"), 3))
        .select(
            "key", "source_id", "first", "source_first", "shift", "own_length", "sides"
        )
    )
    return pairs.mapInArrow(partial(_verify_links, search=search), _PASSAGES_SCHEMA)


def _find_unresolved_min_hashes(
    excerpts: DataFrame, similar_passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the min-hashes of blocks not covered by ``similar_passages``, if an earlier document also has them."""
    blocks = excerpts.select("key", inline("blocks"))
    spans = similar_passages.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    end = col("last") + search.min_words
    is_covered = exists(
        "spans", lambda span: (span["start"] <= col("first")) & (end <= span["end"])
    )
    max_uncovered_id = F.max(when(is_covered, None).otherwise(col("key.doc_id")))
    by_min_hash = blocks.join(spans, "key", "left").groupBy("min_hash")
    return (
        by_min_hash.agg((max_uncovered_id > F.min("key.doc_id")).alias("is_open"))
        .where("is_open")
        .select("min_hash")
    )


def _build_content_chunk(blocks: pa.RecordBatch) -> dict:
    """Encode the segment content hashes of a batch of blocks as a chunk."""
    content_hashes, bounds = from_binary_array(blocks["contents"])
    doc_ids, text_hashes = (
        blocks[name].to_numpy().repeat(np.diff(bounds))
        for name in ("doc_id", "text_hash")
    )
    positions = concat_ranges(blocks["first"].to_numpy(), np.diff(bounds))
    return {
        **encode_chunk(content_hashes, doc_ids, positions),
        "text_hashes": to_binary_array(text_hashes),
    }


def _repeats(chunk: pa.RecordBatch, holders: np.ndarray) -> dict:
    """Return the runs of consecutive segments that first occur in the same earlier document at the same shift."""
    _, doc_ids, positions = decode_chunk(chunk)
    alignment = {
        "doc_id": doc_ids,
        "text_hash": from_binary_array(chunk["text_hashes"])[0],
        "source_id": holders["source_id"],
        "shift": holders["position"] - positions,
    }
    is_repeat = holders["is_shared"] & (holders["source_id"] < doc_ids)
    continues_run = is_repeat[1:] & is_repeat[:-1] & (np.diff(positions) == 1)
    for column in alignment.values():
        continues_run &= column[1:] == column[:-1]
    first = np.flatnonzero(is_repeat & ~np.append(False, continues_run))
    last = np.flatnonzero(is_repeat & ~np.append(continues_run, False))
    runs = {name: column[first] for name, column in alignment.items()}
    return {**runs, "first": positions[first], "last": positions[last]}


def _find_verbatim_passages(
    excerpts: DataFrame,
    unresolved_hashes: DataFrame,
    search: PassageSearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Match segments with an unresolved min-hash by content hash, and merge consecutive matches into passages."""
    zipped = excerpts.select("key", inline(arrays_zip("blocks", "contents")))
    blocks = zipped.select("key.*", "blocks.*", "contents").join(
        broadcast_if_small(unresolved_hashes), "min_hash", "left_semi"
    )
    content_chunks = docs.map_texts(
        blocks,
        _build_content_chunk,
        f"{CHUNK_SCHEMA}, text_hashes binary",
        column="contents",
    )
    repeats = map_with_holders(
        materialize_chunks(content_chunks, materialize),
        _repeats,
        _REPEATS_SCHEMA,
        materialize,
    )
    alignment_cols = ["doc_id", "text_hash", "source_id", "shift"]
    runs = _assign_interval_groups(repeats, alignment_cols, 1, "run")
    start = F.min("first")
    end = F.max("last") + search.min_words
    merged_runs = runs.groupBy(*alignment_cols, "run").agg(
        start.alias("start"), end.alias("end")
    )
    return merged_runs.select(
        struct("doc_id", "text_hash").alias("key"),
        *("source_id", "start", "end"),
        *(
            (col(name) + col("shift")).alias(f"source_{name}")
            for name in ("start", "end")
        ),
        lit(1.0).alias("similarity"),
    )


def _build_shingle_chunk(excerpts: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Encode the shingles of a batch of excerpts as a chunk, flagging those covered by ``cuts``."""
    shingles, bounds = from_binary_array(excerpts["shingles"])
    cuts = excerpts["cuts"].flatten()
    rows = excerpts["cuts"].value_parent_indices().to_numpy()
    excerpt_starts = bounds[rows]
    excerpt_ends = bounds[rows + 1]
    doc_offsets = excerpt_starts - excerpts["start"].to_numpy()[rows]
    starts = np.clip(
        doc_offsets + cuts.field("start").to_numpy(), excerpt_starts, excerpt_ends
    )
    ends = np.clip(
        doc_offsets + cuts.field("end").to_numpy() - search.shingle_words + 1,
        starts,
        excerpt_ends,
    )
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(shingles) + 1)
        - np.bincount(ends, minlength=len(shingles) + 1)
    )
    lengths = np.diff(bounds)
    doc_ids = excerpts["key"].field("doc_id").to_numpy().repeat(lengths)
    excerpt_metadata = pa.record_batch(
        {"key": excerpts["key"], "start": excerpts["start"], "length": lengths}
    ).to_struct_array()
    return {
        **encode_chunk(shingles, doc_ids, np.zeros_like(doc_ids)),
        "is_cut": to_binary_array(coverage[:-1] > 0),
        "excerpts": to_list_array(excerpt_metadata, [0, len(excerpt_metadata)]),
    }


def _build_shingle_chunks(
    excerpts: DataFrame, passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    cuts = passages.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    excerpts_with_cuts = excerpts.select("key", "start", "shingles").join(
        cuts, "key", "left"
    )
    schema = f"{CHUNK_SCHEMA}, is_cut binary, excerpts array<struct<{docs.KEY_SCHEMA}, start int, length bigint>>"
    return docs.map_texts(
        excerpts_with_cuts,
        partial(_build_shingle_chunk, search=search),
        schema,
        column="shingles",
    )


def _mask_unshared_shingles(
    shingles: np.ndarray, is_shared: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Replace each span's unshared shingles with small integers, which saves space and preserves set cardinalities."""
    masked = shingles.copy()
    unshared_idx = np.flatnonzero(~is_shared)
    span_ids = bounds_to_sequence_ids(bounds := unshared_idx.searchsorted(bounds))
    masked[unshared_idx] = (
        map_to_first_occurrence(shingles[unshared_idx], span_ids) - bounds[span_ids]
    )
    return masked


def _hash_masked_content(masked: np.ndarray) -> int:
    """Hash a masked span. Spans that differ only in shingles unique to their own document get the same hash."""
    return int.from_bytes(blake2b(masked, digest_size=8).digest(), signed=True)


def _extract_candidate_spans(
    chunk: pa.RecordBatch, holders: np.ndarray, search: PassageSearchConfig
) -> dict:
    """Extract candidate source and copy spans from excerpts.

    Copies also carry a mask of unmatched shingles in ``open`` and their probe positions in ``places``.
    """
    thresholds = search.width, search.min_similarity
    hashes, doc_ids, _ = decode_chunk(chunk)
    is_shared = holders["is_shared"].copy()
    # Frequencies are rounded down to a power of two, and are 0 in the earliest document that contains the shingle.
    frequencies = (
        (is_shared & (holders["source_id"] < doc_ids))
        << np.frexp(holders["n_rows"])[1].astype(np.int64)
    ) >> 1
    is_unmatched = (frequencies > 0) & ~from_binary_array(chunk["is_cut"], bool)[0]
    excerpts = chunk["excerpts"].flatten()
    excerpt_ids = bounds_to_sequence_ids(
        excerpt_bounds := lengths_to_bounds(excerpts.field("length").to_numpy())
    )

    sources = find_true_spans_by_sequence(
        may_be_similar(hashes, is_shared, *thresholds, sequences=excerpt_ids),
        excerpt_ids,
    )
    positions, bounds = concat_ranges(*sources), lengths_to_bounds(sources[1])
    masked = _mask_unshared_shingles(hashes[positions], is_shared[positions], bounds)
    content_hashes = [
        _hash_masked_content(span) for span in _iter_sequences(masked, bounds)
    ]

    copies = find_true_spans_by_sequence(
        may_be_similar(hashes, frequencies > 0, *thresholds, is_unmatched, excerpt_ids),
        excerpt_ids,
    )
    positions, bounds = concat_ranges(*copies), lengths_to_bounds(copies[1])
    span_ids = bounds_to_sequence_ids(bounds)
    is_open = is_unmatched[positions]
    probes = select_rarest_probes(
        hashes[positions], frequencies[positions], is_open, *thresholds, span_ids
    )
    copy_columns = {
        "places": to_list_array(
            (probes - bounds[span_ids[probes]]).astype(np.int32),
            probes.searchsorted(bounds),
        ),
        "open": to_binary_array(is_open, bounds),
    }

    starts, lengths = map(np.append, sources, copies)
    rows = excerpt_ids[starts]
    return {
        "key": excerpts.field("key").take(rows),
        "start": excerpts.field("start").to_numpy()[rows]
        + starts
        - excerpt_bounds[rows],
        "shingles": to_list_array(
            np.append(masked, hashes[positions]), lengths_to_bounds(lengths)
        ),
        "content": content_hashes + [None] * (len(rows) - len(content_hashes)),
        **{
            name: pa.concat_arrays([pa.nulls(len(content_hashes), column.type), column])
            for name, column in copy_columns.items()
        },
    }


def _match_probes_to_sources(
    copies: DataFrame, sources: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return a row for each probe of a copy and for each source that contains it.

    Sources are deduplicated by content hash, keeping the earliest.
    """
    probe_shingle = explode(
        transform("places", lambda position: get("shingles", position))
    )
    probes = materialize(
        copies.select(
            "name",
            "key.doc_id",
            probe_shingle.alias("shingle"),
            lit(True).alias("is_copy"),
        )
    )
    distinct_probes = broadcast_if_small(
        materialize(probes.select("shingle").distinct()), otherwise="shuffle_hash"
    )
    earliest_name = min_by("name", struct("key", "start")).alias("name")
    earliest_sources = broadcast_if_small(
        materialize(sources.groupBy("content").agg(earliest_name).select("name"))
    )
    deduped_sources = sources.join(earliest_sources, "name", "left_semi")
    source_shingles = deduped_sources.select(
        "name", "key.doc_id", explode("shingles").alias("shingle")
    )
    return probes.unionByName(
        materialize(
            source_shingles.join(distinct_probes, "shingle", "left_semi").withColumn(
                "is_copy", lit(False)
            )
        )
    )


def _num_tile_splits() -> Column:
    """Return the number of splits of ``n_rows`` spans needed for each split to fit one side of a tile."""
    return F.ceil(col("n_rows") / isqrt(_PAIRS_PER_TILE))


def _assign_blocks(
    postings: DataFrame, shingle_stats: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign each span and its shingles in ``postings`` to a ``block``, keyed by the earliest document with any of them.

    A source gets one block per frequency ``level``, so that a rare probe does not fetch every source of a common
    passage. For shingles whose postings fit in one tile, the source gets a block of its own.
    """
    level = when(col("is_copy"), -1).when(
        _num_tile_splits() > 1, floor(log2("n_rows") / 2)
    )
    spans = (
        join_group_stats(postings, shingle_stats, ["shingle"])
        .groupBy("name", "doc_id", "is_copy", level.alias("level"))
        .agg(
            F.min("first_id").alias("first_id"),
            collect_list("shingle").alias("shingles"),
        )
    )
    blocking_key = when(col("level").isNull(), col("name")).otherwise(
        xxhash64("level", "first_id")
    )
    members = materialize(
        spans.select(
            "name", "doc_id", "is_copy", "shingles", blocking_key.alias("family")
        )
    )
    group_sizes = materialize(members.groupBy("family").agg(count("*").alias("n_rows")))
    block = xxhash64("family", pmod("name", _num_tile_splits())).alias("block")
    return join_group_stats(members, group_sizes, ["family"]).select(
        "name", "doc_id", "is_copy", "shingles", block
    )


def _find_candidate_sources(
    block_members: DataFrame, shingle_stats: DataFrame
) -> DataFrame:
    """For each ``block`` of copies, return the ``name`` of every earlier source that contains one of its probes.

    Up to 64 sources of a block are joined as a single row. The ``bits`` bitmask records which of them contain the
    shingle, so that the others are not fetched.
    """
    row_index = row_number().over(Window.partitionBy("block").orderBy("name")) - 1
    bit = call_function("shiftleft", lit(1).cast("bigint"), row_index % 64)
    source_group = xxhash64("block", shiftright(row_index, 6))
    copies = block_members.where("is_copy")
    sources = block_members.where("NOT is_copy")
    sources = sources.withColumns({"holders": source_group, "bit": bit})
    shingle = explode("shingles")
    probes = (
        copies.withColumn("shingle", shingle)
        .groupBy("shingle", "block")
        .agg(F.max("doc_id").alias("last_id"))
    )
    source_postings = sources.withColumn("shingle", shingle).groupBy(
        "shingle", "holders"
    )
    source_postings = source_postings.agg(
        F.min("doc_id").alias("first_id"), bit_or("bit").alias("bits")
    )
    matches = join_with_salted_hot_keys(
        source_postings, probes, "shingle", shingle_stats, col("holders")
    ).where("first_id < last_id")
    candidate_masks = matches.groupBy("block", "holders").agg(
        F.max("last_id").alias("last_id"), bit_or("bits").alias("bits")
    )
    candidates = candidate_masks.join(
        sources.select("holders", "bit", "name", "doc_id").hint("merge"), "holders"
    )
    return (
        candidates.where("bits & bit != 0 AND doc_id < last_id")
        .select("block", "name")
        .distinct()
    )


def _build_tiles(postings: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the span keys in each ``tile``, which pairs a block of copies with one split of its candidate sources."""
    shingle_stats = materialize(
        postings.groupBy("shingle").agg(
            count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
        )
    )
    block_members = materialize(_assign_blocks(postings, shingle_stats, materialize))
    candidate_sources = materialize(
        _find_candidate_sources(block_members, shingle_stats)
    )
    source_counts = materialize(
        candidate_sources.groupBy("block").agg(count("*").alias("n_rows"))
    )
    all_splits = explode(sequence(lit(0), _num_tile_splits() - 1))
    source_split = pmod(xxhash64("name"), _num_tile_splits())
    copies = (
        block_members.where("is_copy")
        .join(source_counts.hint("merge"), "block")
        .withColumn("share", all_splits)
    )
    sources = join_group_stats(candidate_sources, source_counts, ["block"]).withColumn(
        "share", source_split
    )
    tile = xxhash64("block", "share").alias("tile")
    return copies.select(*_SPAN_KEY, tile).unionByName(
        sources.select("name", lit(False).alias("is_copy"), tile)
    )


def _find_runs_near_unmatched(
    copy_shingles: np.ndarray,
    source: np.ndarray,
    shift: int,
    is_open: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[SimilarRun]:
    """Yield similar runs from the spans of a copy that share an unmatched shingle, and enough others, with the source."""
    thresholds = (search.width, search.min_similarity)
    is_shared = fast_isin(copy_shingles, source)
    shared_idx = np.flatnonzero(is_shared)
    if is_open[shared_idx].any() and shared_idx[-1] + 1 - shared_idx[0] >= search.width:
        for start, end in find_true_spans(
            may_be_similar(copy_shingles, is_shared, *thresholds, is_open)
        ):
            for run in find_similar_runs(
                copy_shingles[start:end], source, start + shift, *thresholds
            ):
                yield run._replace(start=start + run.start, end=start + run.end)


def _find_covering_passages(
    copy: dict,
    copy_shingles: np.ndarray,
    sources: list[tuple],
    index: SourceIndex,
    min_overlap: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[tuple]:
    """Compare a copy with each earlier source that contains one of its probes, until no unmatched shingles remain.

    A passage nested in a longer one is never reported and covers no new shingles, so sources that can only produce
    such passages are skipped.
    """
    thresholds = (search.width, search.min_similarity)
    trailing_words = search.shingle_words - 1
    n_earlier_sources = bisect_left(sources, (copy["key"]["doc_id"],))
    shifts = index.shifts(
        copy_shingles,
        np.array(copy["places"], np.int64),
        n_earlier_sources,
        min_overlap,
    )
    if not shifts:
        return
    is_open = bytearray(copy["open"])
    equal_runs = index.ordered_runs(copy_shingles, list(shifts))
    candidate_bounds = equal_runs.outlines(*thresholds)
    # For each start position, the largest end at which a run would be nested in a longer one already found.
    covered_ends = np.zeros(len(copy_shingles), np.int64)
    for source_idx, shift in shifts.items():
        source_id, source_first, source = sources[source_idx]
        if equal_runs.is_tangled[source_idx]:
            runs = _find_runs_near_unmatched(
                copy_shingles, source, shift, np.frombuffer(is_open, bool), search
            )
        elif source_idx in candidate_bounds and any(
            end > covered_ends[start] for start, end in candidate_bounds[source_idx]
        ):
            chains = find_candidate_chains(equal_runs[source_idx], is_open, *thresholds)
            runs = (
                run
                for chain in chains
                for run in find_similar_chains(chain, *thresholds)
            )
        else:
            continue
        for start, end, source_start, source_end, similarity in runs:
            if end > covered_ends[start]:
                is_open[start:end] = bytes(end - start)
                covered_ends[start:end] = np.maximum(covered_ends[start:end], end)
                covered_ends[start] = end - 1
                copy_range = copy["start"] + start, copy["start"] + end + trailing_words
                source_range = (
                    source_first + source_start,
                    source_first + source_end + trailing_words,
                )
                yield copy["key"], source_id, *copy_range, *source_range, similarity
        if 1 not in is_open:
            return


def _select_best_per_start(passages: Iterator[tuple]) -> Iterable[tuple]:
    """Keep a copy's longest passage for each start position, breaking ties by similarity, then by earliest source."""

    def sort_key(passage: tuple) -> tuple:
        _, source_id, _, end, source_start, source_end, similarity = passage
        return -end, -similarity, source_id, source_start, source_end

    return {
        passage[2]: passage for passage in sorted(passages, key=sort_key, reverse=True)
    }.values()


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Verify the copies in each tile against its sources.

    Rows must be grouped by tile, with the sources first and sorted by ``doc_id``.
    """
    tile, sources, index = None, [], None
    for batch in batches:
        passages = []
        for row, shingle_list in zip(
            batch.drop_columns("shingles").to_pylist(), batch["shingles"]
        ):
            shingles = shingle_list.values.to_numpy().copy()
            if row["tile"] != tile:
                tile, sources, index = row["tile"], [], None
            if row["open"] is None:
                sources.append((row["key"]["doc_id"], row["start"], shingles))
            elif sources:
                if index is None:
                    index = SourceIndex([source for _, _, source in sources])
                    min_overlap = search.min_similarity * index.least_variety(
                        search.width
                    )
                passages += _select_best_per_start(
                    _find_covering_passages(
                        row, shingles, sources, index, min_overlap, search
                    )
                )
        if passages:
            yield pa.RecordBatch.from_pydict(
                dict(zip(schema.names, zip(*passages))), schema
            )


def _find_remaining_passages(
    spans: DataFrame, search: PassageSearchConfig, materialize: Materializer
) -> DataFrame:
    """Verify each unmatched copy against all its candidate sources, shuffling shingles per tile rather than per pair.

    A span in a large group is replicated to many tiles. To bound disk usage, tiles are verified in waves. Each wave
    shuffles about ``_WAVE_FACTOR`` times the total shingles of all spans, then frees that space for the next.
    """
    keyed_spans = spans.withColumn("name", xxhash64("key", "start"))
    is_copy = col("open").isNotNull()
    copies = keyed_spans.where(is_copy)
    sources = keyed_spans.where(~is_copy)
    tiles = _build_tiles(
        _match_probes_to_sources(copies, sources, materialize), materialize
    )
    keyed_spans = keyed_spans.withColumn("is_copy", is_copy).drop("content")
    size = F.size("shingles").alias("size")
    span_stats = keyed_spans.select(*_SPAN_KEY, size).join(
        tiles.groupBy(*_SPAN_KEY).count(), _SPAN_KEY, "left"
    )
    replication_factor = (
        span_stats.agg(F.sum(col("size") * col("count")) / F.sum("size")).first()[0]
        or 0
    )
    n_waves = max(ceil(replication_factor / _WAVE_FACTOR), 1)
    verify = partial(
        _verify_tiles,
        search=search,
        schema=to_arrow_schema(StructType.fromDDL(_PASSAGES_SCHEMA)),
    )
    wave_results = []
    for wave in range(n_waves):
        wave_spans = tiles.where(pmod("tile", lit(n_waves)) == wave).join(
            keyed_spans.hint("merge"), _SPAN_KEY
        )
        sorted_spans = wave_spans.repartition("tile").sortWithinPartitions(
            "tile", "is_copy", "key.doc_id", "name"
        )
        wave_results.append(
            materialize(
                sorted_spans.drop(*_SPAN_KEY).mapInArrow(verify, _PASSAGES_SCHEMA)
            )
        )
    return reduce(DataFrame.unionByName, wave_results)


def _find_initial_passages(
    documents: DataFrame, search: PassageSearchConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts, and the passages found by verifying their min-hash links or by exact matching."""
    with interim_tables(documents.sparkSession) as materialize_temp:
        regions = materialize(
            _find_candidate_regions(
                _find_linked_windows(documents, search, materialize_temp), search
            )
        )
    candidate_docs = docs.deduplicate_by_key(
        docs.with_document_key(documents, docs.doc_id()).join(regions, "doc_id"),
        "doc_id",
        "key",
    )
    texts = candidate_docs.select("key", "regions", "row.text").withColumn(
        "text", docs.text()
    )
    excerpts = materialize(
        docs.map_texts(
            texts, partial(_extract_excerpts, search=search), _EXCERPTS_SCHEMA
        )
    )
    similar_passages = materialize(
        _find_similar_passages(excerpts, search, materialize)
    )
    unresolved_hashes = materialize(
        _find_unresolved_min_hashes(excerpts, similar_passages, search)
    )
    with interim_tables(documents.sparkSession) as materialize_temp:
        return excerpts, similar_passages.unionByName(
            materialize(
                _find_verbatim_passages(
                    excerpts, unresolved_hashes, search, materialize_temp
                )
            )
        )


def find_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return verified duplicate passages: ``key``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end``.

    Positions are word offsets, with words split on ASCII whitespace, and ends are exclusive. Matching is
    case-insensitive for ASCII letters. ``similarity`` is the Jaccard similarity of the two shingle sets. Passages
    nested in another passage are dropped.
    """
    docs_with_id = documents.select(docs.doc_id(), "text").where(
        col("doc_id").isNotNull()
    )
    spark = documents.sparkSession
    with interim_tables(spark) as materialize:
        with interim_tables(spark) as materialize_for_spans:
            with interim_tables(spark) as materialize_temp:
                excerpts, initial_passages = _find_initial_passages(
                    docs_with_id, search, materialize_temp
                )
                initial_passages = materialize(initial_passages)
                chunks = materialize_chunks(
                    _build_shingle_chunks(excerpts, initial_passages, search),
                    materialize_for_spans,
                )
            spans = materialize(
                map_with_holders(
                    chunks,
                    partial(_extract_candidate_spans, search=search),
                    _SPANS_SCHEMA,
                    materialize_for_spans,
                )
            )
        passages = initial_passages.unionByName(
            _find_remaining_passages(spans, search, materialize)
        )
        sort_cols = [
            "start",
            desc("end"),
            desc("similarity"),
            "source_id",
            "source_start",
            "source_end",
        ]
        preceding_window = (
            Window.partitionBy("key")
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_nested = coalesce(
            col("end") <= F.max("end").over(preceding_window), lit(False)
        )
        return checkpoint_dataframe(
            passages.withColumn("is_inner", is_nested)
            .where(~col("is_inner"))
            .drop("is_inner")
        )


def _remove_word_spans(batch: pa.RecordBatch) -> dict:
    """Remove the words in each text's ``passages``, along with their trailing whitespace."""
    texts = Texts.of(batch["text"])
    words = texts.words()
    passages = batch["passages"].flatten()
    rows = batch["passages"].value_parent_indices().to_numpy()
    starts, ends = (
        words.bounds[rows] + passages.field(name).to_numpy()
        for name in ("start", "end")
    )
    removed_words = covered_positions(starts, ends)
    text_ends = texts.bounds[1:] - 1
    keep_mask = np.ones(len(texts.buffer), bool)
    keep_mask[text_ends] = False
    next_starts = np.minimum(
        np.append(words.starts, len(keep_mask))[ends], text_ends[rows]
    )
    for start, end in zip(words.starts[starts], next_starts):
        keep_mask[start:end] = False
    bounds = lengths_to_bounds(
        np.add.reduceat(keep_mask, texts.bounds[:-1], dtype=np.int64)
    ).astype(np.int32)
    return {
        **{name: batch[name] for name in ("doc_id", "has_repeat", "passages")},
        "text": pa.StringArray.from_buffers(
            batch.num_rows, pa.py_buffer(bounds), pa.py_buffer(texts.codes[keep_mask])
        ),
        "n_words": words.counts,
        "n_removed_words": np.diff(np.searchsorted(removed_words, words.bounds)),
    }


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from every row, keeping each passage only in the document with the smallest id.

    The output columns are ``doc_id``; ``has_repeat``, whether the document is a passage's source or contains a copy;
    ``n_words`` before removal and ``n_removed_words``; the removed ``passages``; and the remaining ``text``, which is
    empty for null input. Rows with the same id count as one document, and repeats within a document are not removed.
    Duplicate rows each get the same result. Rows with a null id are excluded from matching and keep their text.
    """
    passages = find_repeated_passages(documents, search)
    passage_struct = struct(
        "start", "end", "source_id", "source_start", "source_end", "similarity"
    )
    cuts = passages.groupBy("key").agg(
        sort_array(collect_list(passage_struct)).alias("passages")
    )
    sources = passages.select(col("source_id").alias("doc_id")).distinct()
    copies_and_sources = cuts.select("key.*", "passages").unionByName(
        sources, allowMissingColumns=True
    )
    cut_entries = collect_list(
        when(col("passages").isNotNull(), struct("text_hash", "passages"))
    )
    cuts_by_doc = copies_and_sources.groupBy("doc_id").agg(
        map_from_entries(cut_entries).alias("cuts")
    )

    passages_type = cuts.schema["passages"].dataType.simpleString()
    docs_with_cuts = (
        documents.select(docs.key(), docs.text())
        .select("key.*", "text")
        .join(cuts_by_doc, "doc_id", "left")
    )
    row_passages = coalesce(
        try_element_at("cuts", col("text_hash")), array().cast(passages_type)
    )
    return docs.map_texts(
        docs_with_cuts.select(
            "doc_id",
            col("cuts").isNotNull().alias("has_repeat"),
            row_passages.alias("passages"),
            "text",
        ),
        _remove_word_spans,
        f"doc_id bigint, has_repeat boolean, n_words bigint, n_removed_words bigint, passages {passages_type}, text string",
    )
