"""Compact windows (Peng, Wang and Deng, 2023): all long subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a hash sequence, each node is the minimum hash in its subtree's span. Every subsequence
that lies in that span and contains the node has the node as its min-hash, so one window represents all of them.
Only subtrees of at least ``width`` hashes are needed, and ``n`` hashes produce about ``2n / width`` such subtrees.
"""

from typing import NamedTuple

import numpy as np

# Break ties between equal hashes by position times this odd multiplier, which keeps the tree balanced for
# repetitive text. The modular inverse recovers the positions.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = np.uint64(2**32 - 1)


class Windows(NamedTuple):
    """Cartesian tree nodes at ``centres`` whose subtrees span the positions from ``starts`` to ``ends`` (exclusive)."""

    starts: np.ndarray
    centres: np.ndarray
    ends: np.ndarray


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Windows:
    """Compute the windows of the ascending, disjoint slices ``hashes[start:end]``, ranking by the upper 32 hash bits.

    The trees of all sequences are built together, top-down, one level at a time.
    """
    tie_breakers = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _LOW_32_MASK
    )
    ranks = np.append(hashes & ~_LOW_32_MASK | tie_breakers, np.uint64(0))
    levels = [np.zeros((3, 0), np.int64)]
    spans = np.column_stack([starts, ends])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(ranks[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (min_ranks * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).view(
            np.int64
        )
        levels.append(np.array([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    return Windows(*np.hstack(levels))
