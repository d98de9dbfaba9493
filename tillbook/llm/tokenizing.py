"""Encode texts with a ``tokenizers`` file, caching the encodings of common words.

Most tokenizers never produce a token that spans a word and the whitespace or punctuation after it. The encoding of
a text then equals the concatenated encodings of its words, each with its leading space. A few words make up most
of any corpus, so a cache lookup is several times faster than running the tokenizer on every occurrence.
"""

import itertools
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_bounds, concat_ranges
from tillbook.llm.texts import NOT_WHITESPACE, Texts

# About 140 MB per Python worker. Common words appear early, so the cache never evicts entries.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

_WORDS_PER_CALL = 512

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_CASE_FOLD_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
_PUNCTUATION = bytes(byte in b",.;:!?" for byte in range(256))

# UTF-8 lead byte of the common combining accents, some of which compose only with a letter's lowercase form.
_COMBINING_MARK = b"\xcc"

_PROBE_TEXT = "It's  a\tprobe:\n\n 12 3 naïve ΟΔΟΣ 東京, e\u0301 \u0301x\xa0 y\u3000\n(z) 'll\r\nwww.the end?! "


class Tokens(NamedTuple):
    """Encoded texts. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``, with code point offsets into that text."""

    bounds: np.ndarray
    ids: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets of text bounds, punctuation after a letter, and ASCII whitespace after known non-whitespace."""
    in_word = texts.marks(NOT_WHITESPACE)
    ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    non_ascii_ends = ends[texts.codes[ends - 1] > 127]
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = texts.marks(_LETTERS)[:-1] & texts.marks(_PUNCTUATION)[1:]
    is_boundary[ends] = True
    is_boundary[
        non_ascii_ends[
            np.isin(texts.codes[non_ascii_ends - 2], _SPACE_PENULTIMATE_BYTES)
        ]
    ] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    text = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = Texts.of(pa.array([text]), ending="")
    words = [
        probe.buffer[start:end].decode()
        for start, end in itertools.pairwise(_find_word_boundaries(probe))
    ]
    full_text_ids, *ids_per_word = (
        tokenizer.encode(piece, add_special_tokens=False).ids
        for piece in [text, *words]
    )
    return full_text_ids == list(itertools.chain(*ids_per_word))


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str], width: int) -> list[bytes]:
    """Encode pieces as one text and pack each piece's tokens as uint32s: the first ``width`` of (id, start, end)."""
    encoding = tokenizer.encode("".join(pieces), add_special_tokens=False)
    piece_starts = lengths_to_bounds(list(map(len, pieces)))[:-1]
    offsets = np.fromiter(
        itertools.chain.from_iterable(encoding.offsets), np.int64
    ).reshape(-1, 2)
    bounds = np.append(np.searchsorted(offsets[:, 0], piece_starts), len(offsets))
    tokens = np.array(encoding.ids, np.uint32)
    if width > 1:
        tokens = np.column_stack(
            [
                tokens,
                np.uint32(offsets - np.repeat(piece_starts, np.diff(bounds))[:, None]),
            ]
        )
    packed = tokens.tobytes()
    return [
        packed[start:end]
        for start, end in itertools.pairwise((4 * width * bounds).tolist())
    ]


class Encoder:
    """Tokenizer wrapper for Spark tasks. Does not add special tokens, truncate or pad.

    The file is loaded on the driver and broadcast, so executors need no local copy. ``by_word`` enables the word
    cache described in the module docstring; tokenizers that fail a compatibility check are rejected. The cache is
    broadcast along with the tokenizer, so each worker keeps its own copy across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and not _encodes_words_independently(tokenizer):
            raise ValueError(f"the tokens of {path} depend on neighbouring words")
        self._by_word = by_word
        folded_probe = _PROBE_TEXT.encode().translate(_CASE_FOLD_TABLE).decode()
        self._may_fold = (
            by_word
            and tokenizer.encode(_PROBE_TEXT).ids == tokenizer.encode(folded_probe).ids
        )
        added_tokens = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._case_sensitive = [*added_tokens, _COMBINING_MARK]
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def _folded(self, texts: Texts) -> Texts:
        """Normalize case and newlines to reduce distinct words, unless doing so could change the encoding."""
        if not self._may_fold:
            return texts
        folded = texts.buffer.translate(_CASE_FOLD_TABLE)
        return (
            texts
            if any(pattern in folded for pattern in self._case_sensitive)
            else texts._replace(buffer=folded)
        )

    def _packed(self, pieces: list[str], width: int) -> list[bytes]:
        """Return packed tokens for distinct pieces, batching the cache misses that are safe to concatenate."""
        tokenizer, caches = self._shared.value
        cache = caches.setdefault(width, {})
        packed = list(map(cache.get, pieces))
        batchable, batches = [], []
        for index in [index for index, tokens in enumerate(packed) if tokens is None]:
            if (
                self._by_word
                and pieces[index][0] in " \n"
                and not pieces[index][-1].isspace()
            ):
                batchable.append(index)
            else:
                batches.append([index])
        batches += [
            batchable[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batchable), _WORDS_PER_CALL)
        ]
        for indices in batches:
            for index, tokens in zip(
                indices,
                _encode_pieces(tokenizer, [pieces[index] for index in indices], width),
            ):
                packed[index] = tokens
                if (
                    len(cache) < MAX_CACHED_WORDS
                    and len(pieces[index]) <= MAX_CACHED_WORD_LENGTH
                ):
                    cache[pieces[index]] = tokens
        return packed

    def encode(self, column: pa.Array, with_offsets: bool = False) -> Tokens:
        """Tokenize every text in ``column``, which must not contain nulls."""
        texts = self._folded(Texts.of(column, ending=""))
        byte_offsets = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.bounds)
        )
        pieces = pa.StringArray.from_buffers(
            len(byte_offsets) - 1,
            pa.py_buffer(np.int32(byte_offsets)),
            pa.py_buffer(texts.buffer),
        )
        dict_encoded = pieces.dictionary_encode()
        width = 3 if with_offsets else 1
        packed = self._packed(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), width
        )

        dict_tokens = np.frombuffer(b"".join(packed), np.uint32).reshape(-1, width)
        dict_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // (
            4 * width
        )
        dict_indices = dict_encoded.indices.to_numpy()
        counts = dict_counts[dict_indices]
        tokens = dict_tokens.take(
            concat_ranges(lengths_to_bounds(dict_counts)[dict_indices], counts), axis=0
        )
        first_pieces = np.searchsorted(byte_offsets, texts.bounds)
        bounds = lengths_to_bounds(counts)[first_pieces]
        if not with_offsets:
            return Tokens(bounds, tokens[:, 0])

        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(texts.codes >> 6 == 0b10), byte_offsets
        )
        offsets_in_text = char_offsets[:-1] - np.repeat(
            char_offsets[first_pieces[:-1]], np.diff(first_pieces)
        )
        shifts = np.repeat(offsets_in_text, counts)
        return Tokens(
            bounds, tokens[:, 0], shifts + tokens[:, 1], shifts + tokens[:, 2]
        )
