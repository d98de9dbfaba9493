import itertools
from random import Random

import numpy as np
import pytest
import xxhash

from tillbook.llm.xxh64 import hash_spans

BUFFERS = {
    "empty": b"",
    "zeros": bytes(70),
    "ones": b"\xff" * 70,
    "random": Random(0).randbytes(150),
}


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("buffer", BUFFERS.values(), ids=BUFFERS)
def test_hash_spans_matches_xxhash_for_every_span(buffer, seed):
    spans = list(itertools.combinations_with_replacement(range(len(buffer) + 1), 2))
    expected = [xxhash.xxh64_intdigest(buffer[start:end], seed) for start, end in spans]
    assert hash_spans(buffer, *np.array(spans).T, seed).tolist() == expected


def test_hash_spans_returns_empty_for_no_spans():
    empty_offsets = np.zeros(0, np.int64)
    assert hash_spans(b"text", empty_offsets, empty_offsets, 42).tolist() == []
