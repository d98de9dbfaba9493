"""Token counts per field or section that reconcile with the document total.

Encoding sections separately would produce different tokens from those a model sees. Instead, each document is
encoded once in full, and token character spans are joined to section spans. Both are in the same row, so this
interval join needs no shuffle. An allocation rule assigns each token that spans several sections to one of them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    count,
    inline,
    length,
    lit,
    struct,
)

from tillbook.llm import documents as docs
from tillbook.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    bounds_to_sequence_ids,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.tokenizing import Encoder

# Assign a token to the section it overlaps most (earliest on ties), or to the first or last section it overlaps.
ALLOCATION_RULES = ("largest_overlap", "first", "last")

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_crossing bigint, n_unassigned bigint, "
    "sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>"
)


def concat_fields(separator: str = "\n", **fields: Column) -> tuple[Column, Column]:
    """Concatenate fields and return the text and its section spans. Spans exclude separators; nulls become empty."""
    values = [coalesce(field.cast("string"), lit("")) for field in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *values), array(*sections)


def _line_sections(column: pa.Array) -> pa.ListArray:
    lines = pc.split_pattern(column, "\n")
    bounds = lengths_to_bounds(lines.value_lengths().to_numpy())
    line_offsets = lengths_to_bounds(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    doc_offsets = line_offsets[bounds[bounds_to_sequence_ids(bounds)]]
    names = pc.if_else(line_offsets[:-1] == doc_offsets, "title", "paragraph")
    columns = [names, line_offsets[:-1] - doc_offsets, line_offsets[1:] - doc_offsets]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["name", "start", "end"]), bounds
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return token counts for sorted, disjoint sections, and the indices of tokens that cross a section boundary."""
    first = np.searchsorted(token_ends, starts, "right")
    end = np.where(ends > starts, np.searchsorted(token_starts, ends), first)
    first_inside = np.clip(np.searchsorted(token_starts, starts), first, end)
    end_inside = np.clip(np.searchsorted(token_ends, ends, "right"), first_inside, end)

    crossing_counts = np.concatenate([first_inside - first, end - end_inside])
    tokens = concat_ranges(np.concatenate([first, end_inside]), crossing_counts)
    sections = np.repeat(np.tile(np.arange(len(starts)), 2), crossing_counts)
    overlaps = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
        token_starts[tokens], starts[sections]
    )
    priorities = {"largest_overlap": overlaps, "first": -sections, "last": sections}[
        rule
    ]
    ranked = np.lexsort([sections, -priorities, tokens])
    selected = ranked[np.diff(tokens[ranked], prepend=-1) > 0]
    return (
        end_inside
        - first_inside
        + np.bincount(sections[selected], minlength=len(starts)),
        tokens[selected],
    )


def _count_batch_tokens(batch: pa.RecordBatch, encoder: Encoder, rule: str) -> dict:
    """Count tokens per section, using batch-wide offsets so that one interval join covers all documents."""
    tokens = encoder.encode(batch["text"], with_offsets=True)
    lengths = pc.utf8_length(batch["text"]).to_numpy()
    doc_offsets = lengths_to_bounds(lengths + 1)[:-1]
    token_doc_offsets = np.repeat(doc_offsets, np.diff(tokens.bounds))
    token_starts = np.maximum.accumulate(tokens.starts + token_doc_offsets)
    token_ends = np.maximum.accumulate(
        np.maximum(tokens.ends + token_doc_offsets, token_starts + 1)
    )

    section_lists = (
        batch["sections"]
        if "sections" in batch.column_names
        else _line_sections(batch["text"])
    )
    sections = section_lists.flatten()
    bounds = lengths_to_bounds(section_lists.value_lengths().to_numpy())
    row_ids = bounds_to_sequence_ids(bounds)
    starts, ends = (
        doc_offsets[row_ids]
        + np.clip(sections.field(name).fill_null(0).to_numpy(), 0, lengths[row_ids])
        for name in ("start", "end")
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])

    counts, crossing_tokens = _allocate_tokens(
        token_starts, token_ends, starts, ends, rule
    )
    columns = [
        sections.field("name").take(order),
        starts - doc_offsets[row_ids],
        ends - doc_offsets[row_ids],
        counts,
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, tokens.bounds)),
        "n_unassigned": np.diff(tokens.bounds) - segment_sums(counts, bounds),
        "sections": to_list_array(
            pa.StructArray.from_arrays(columns, ["name", "start", "end", "n_tokens"]),
            bounds,
        ),
    }


def count_tokens(
    documents: DataFrame,
    encoder: Encoder,
    sections: Column | None = None,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and sorted ``sections``, each with its own ``n_tokens``.

    ``sections`` is an array of (name, start, exclusive end) structs, with offsets in code points. By default each
    line, including its newline, is a section: ``title`` for the first and ``paragraph`` for the rest.
    ``n_crossing`` counts tokens that cross a section boundary; these are allocated by ``rule``, one of
    ``ALLOCATION_RULES``. ``n_unassigned`` counts tokens that overlap no section. A zero-width token is treated as
    covering the next character.

    Sections are clipped to the text, and null bounds default to 0. Overlapping characters belong to the section
    that starts first, with ties broken by list order. Null sections are ignored. A null or empty text has no
    tokens. Duplicate rows and rows with null ids are processed normally.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    section_cols = (
        []
        if sections is None
        else [coalesce(array_compact(sections.cast(_SECTIONS_SCHEMA)), array())]
    )
    input_df = documents.select(
        docs.doc_id(),
        docs.text(),
        *(column.alias("sections") for column in section_cols),
    )
    return docs.map_texts(
        input_df,
        partial(_count_batch_tokens, encoder=encoder, rule=rule),
        _COUNTS_SCHEMA,
    )


def sum_tokens_by_section(counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_tokens`` into ``n_sections`` and ``n_tokens`` per section ``name``."""
    sections = counts.select(inline("sections"))
    return sections.groupBy("name").agg(
        count("*").alias("n_sections"), F.sum("n_tokens").alias("n_tokens")
    )
