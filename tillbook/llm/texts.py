"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, mixed, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a ``Texts`` buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class Texts(NamedTuple):
    """A batch of texts in a single UTF-8 buffer, where text ``i`` occupies bytes ``bounds[i]:bounds[i + 1]``."""

    buffer: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, ending: str = "\n") -> "Texts":
        """Build from a column without nulls, appending ``ending`` to each text so that words do not span texts."""
        terminated = pc.binary_join_element_wise(column.cast(pa.string()), "", ending)
        bounds = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
        return cls(terminated.buffers()[2].to_pybytes()[: bounds[-1]], bounds)

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.buffer, np.uint8)

    def marks(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask over the buffer, using a 256-entry lookup table of zeros and ones."""
        return np.frombuffer(self.buffer.translate(lookup_table), bool)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return self._replace(buffer=self.buffer.lower())

    def words(self, word_bytes: bytes = NOT_WHITESPACE) -> Spans:
        edges = np.flatnonzero(np.diff(self.marks(word_bytes), prepend=False))
        starts, ends = edges.reshape(-1, 2).T.copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.codes == ord("\n"))
        return Spans(
            np.concatenate([[0], ends + 1])[:-1],
            ends,
            np.searchsorted(ends, self.bounds),
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.buffer) + 1, "<u8", self.buffer + bytes(8), strides=(1,)
        )
        lengths = spans.ends - spans.starts
        acc = mixed(
            uint64_view[spans.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) >> 3
        offsets = concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks) << 3
        chunks = uint64_view[
            np.repeat(spans.starts[long_indices], n_extra_chunks) + offsets
        ]
        chunks &= _LOW_BYTE_MASKS.take(
            np.repeat(lengths[long_indices], n_extra_chunks) - offsets, mode="clip"
        )
        np.add.at(
            acc,
            np.repeat(long_indices, n_extra_chunks),
            mixed(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mixed(acc + lengths.view(np.uint64))
