import itertools
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import records, values
from tests.llm.corpus import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    read_parquet_rows,
)
from tillbook.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from tillbook.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    token_file_index,
)
from tillbook.llm.token_files import TokenFile, read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path

FRAGMENTS = [
    *"aZ7'.,éΣİ東😀\0\x1c \t\n\r\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    "'s",
    "  ",
    "the",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path(TRAINING_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 500),
    st.integers(0, 32),
    st.integers(0, 32),
    st.integers(0, 100),
    st.integers(0, 99),
)
def test_pack_unpack_round_trip(count, base_bits, outlier_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    numbers = rng.integers(
        2 ** np.where(rng.random(count) < 0.1, outlier_bits, base_bits)
    )
    packed, sizes = pack(numbers.astype(np.uint32), percentile)
    assert sizes.sum() == len(packed)
    assert unpack(packed, sizes)[:count].tolist() == numbers.tolist()


def test_outlier_is_patched_without_increasing_block_bit_width():
    numbers = np.array([1000, 1001] * (BLOCK_SIZE // 2), np.uint32)
    numbers[5] = 1001 + 2 * 300
    assert (
        pack(numbers)[0]
        == b"\xe8\x03\0\0" + bytes([1, 1, 2]) + b"\xaa" * 16 + b"\x05\x2c\x01"
    )


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@pytest.mark.parametrize(
    ("by_word", "more"),
    [
        (True, []),
        (True, ["<|endoftext|>", "<|EndOfText|>"]),
        (True, ["\u0301", "J\u030c"]),
        (False, []),
    ],
)
def test_ids_and_offsets_match_full_text_tokenization(spark, name, by_word, more):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    text_encoder = Encoder(spark, get_tokenizer_path(name), by_word)
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS + more, k=i % 14)) for i in range(5000)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):  # Run with a cold cache, then a warm one.
        tokens = text_encoder.encode(pa.array(texts), with_offsets=True)
        assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
        assert tokens.ids.tolist() == [
            token for encoding in expected for token in encoding.ids
        ]
        assert tokens.ids.tolist() == text_encoder.encode(pa.array(texts)).ids.tolist()
        assert list(zip(tokens.starts, tokens.ends)) == [
            span for encoding in expected for span in encoding.offsets
        ]
    assert text_encoder.encode(
        pa.array(["", ""]), with_offsets=True
    ).bounds.tolist() == [0, 0, 0]


def test_by_word_encoder_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(ValueError, match="neighbouring words"):
        Encoder(spark, f"{tmp_path}/prefixed.json", by_word=True)


def test_sample_corpus_round_trips_in_doc_id_order(spark, shop_dir, ids_of):
    expected, start = [], 0
    for row in sorted(read_parquet_rows(shop_dir), key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        values(
            token_file_index(spark, shop_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_edge_case_rows_round_trip_across_files_ignoring_orphan_files(
    spark, odd_documents, tmp_path, encoder, ids_of
):
    output_dir = tmp_path / "two words 100%"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(odd_documents, str(output_dir), encoder, end_id=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(output_dir.glob("*.tokens"))) > 3
    (output_dir / "part-000000-lost.tokens").write_bytes(b"half a file")

    actual = records(read_token_files(spark, str(output_dir)).orderBy("start"))
    expected = sort_rows(
        (row.get("doc_id"), ids_of(row.get("text"))) for row in make_edge_case_rows()
    )
    assert sort_rows((row["doc_id"], row["ids"]) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        2**63 - 1,
        None,
        None,
    ]
    assert [row["start"] for row in actual] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in actual),
    ][:-1]


def test_token_file_supports_custom_order_and_range_reads(
    spark, tmp_path, encoder, ids_of
):
    texts = ["one two three " * 100, "four five " * 70]
    write_token_files(
        documents(spark, numbered(texts)),
        str(tmp_path),
        encoder,
        1,
        order=[-col("doc_id")],
    )
    [path] = Path(tmp_path).glob("*.tokens")
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    expected = ids_of(texts[1]) + ids_of(texts[0])
    for start, end in [(0, 0), (0, 442), (127, 129), (128, 256), (441, 442)]:
        assert token_file.read(start, end).tolist() == expected[start:end]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), encoder, 1)


def test_empty_input_writes_no_token_files(spark, no_documents, tmp_path, encoder):
    write_token_files(no_documents, str(tmp_path), encoder, end_id=1)
    assert (
        read_token_files(spark, str(tmp_path)).count(),
        list(tmp_path.glob("*.tokens")),
    ) == (0, [])
