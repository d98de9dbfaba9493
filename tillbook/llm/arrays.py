"""NumPy helpers for ragged arrays: many short sequences stored in one flat array and delimited by ``bounds``."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each ``seed`` gives a different pseudo-random bijection."""
    values = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def pattern_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each position, combine the ``hashes`` at the given relative offsets. Values past the end count as 0."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return combined


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = lengths
    return bounds.cumsum(out=bounds)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def bounds_to_sequence_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted positions covered by at least one range. Ends are exclusive."""
    is_covered = np.zeros(ends.max(initial=0), bool)
    is_covered[concat_ranges(starts, np.maximum(ends - starts, 0))] = True
    return np.flatnonzero(is_covered)


def stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit values and return them with their original indices.

    The indices are packed into the low bits, so one plain sort usually suffices: hashes rarely differ only there.
    """
    index_mask = values.dtype.type(2 ** len(values).bit_length() - 1)
    order = values & ~index_mask
    order |= np.arange(len(values), dtype=values.dtype)
    order.sort()
    order &= index_mask
    sorted_values = values.take(order := order.view(np.int64))
    if (sorted_values[1:] < sorted_values[:-1]).any():
        correction = sorted_values.argsort(kind="stable")
        return sorted_values[correction], order[correction]
    return sorted_values, order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit values and the inverse indices that reconstruct the input."""
    sorted_values, order = stable_sort_with_indices(values)
    is_first = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.int64)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse[order] = lengths_to_bounds(is_first[1:])
    return sorted_values.compress(is_first), inverse


def has_duplicates(values: np.ndarray) -> bool:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1]) > 0


def first_occurrence_indices(
    values: np.ndarray, indices: np.ndarray, sequence_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return the first of ``indices`` for each distinct value, in no guaranteed order.

    If ``sequence_ids`` is given, deduplicate within each sequence. ``indices`` must then be grouped by sequence.
    """
    selected = values[indices]
    if sequence_ids is not None:
        sorted_values, order = stable_sort_with_indices(selected)
        indices = indices[order]
        return indices[run_bounds(sorted_values, sequence_ids[indices])[:-1]]
    return (
        indices[np.unique(selected, return_index=True)[1]]
        if has_duplicates(selected)
        else indices
    )


def fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, without its overhead on short arrays. ``test_values`` must not be empty."""
    sorted_values = np.sort(test_values)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. An empty sequence sums to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(
    values: np.ndarray, bounds: np.ndarray | None = None
) -> pa.BinaryArray:
    """Serialize each sequence (by default the whole array) to binary, which Spark transfers far faster than lists."""
    offsets = pa.array(
        np.multiply([0, len(values)] if bounds is None else bounds, values.itemsize),
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [*offsets.buffers(), pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    column: pa.Array, dtype: np.typing.DTypeLike = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a ``to_binary_array`` column into values and bounds. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].copy().view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
