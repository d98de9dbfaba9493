"""Builders for small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key row copy first last start end size offset stream host path chance quality kept fingerprint n_rows n_words "
    "signature position seed context shard place words weight sections secrets owner part tie band place_0 text_hash "
    "passages regions _metadata a.b a`b"
).split()

_SYLLABLES = "ka lo mi ne su ra té vi do pa zu fe gü bo ti an".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(generate_words(rng, word_count))


def numbered(texts: Iterable[str | None], **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession, rows: Iterable[Mapping], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, special characters, and duplicate rows and ids."""
    rng = Random(0)
    duplicate_row = {
        "doc_id": 7,
        "text": generate_text(rng, 80),
        "lang": "en",
        "source": "b",
    }
    return [
        {},
        {"doc_id": 1, "source": "a"},
        {"doc_id": 2, "text": "", "lang": "en"},
        {"doc_id": 3, "text": " \t\r\n\v\f", "source": ""},
        {"doc_id": 4, "text": "É", "source": "é"},
        {
            "doc_id": 5,
            "text": "a\0b \u00a0 😀\u2028東京 e\u0301 <|endoftext|>\n\nİ ß",
            "source": "a",
        },
        {"doc_id": 6, "text": generate_text(rng, 200_000), "lang": "en", "source": "a"},
        duplicate_row,
        duplicate_row,
        {"doc_id": 8, "text": generate_text(rng, 70), "source": "b"},
        {"doc_id": 8, "text": generate_text(rng, 90), "source": "B"},
        {"doc_id": -(2**63), "text": "x" * 20_000, "source": "a"},
        {"doc_id": 2**63 - 1, "text": "la " * 5000},
        {"text": generate_text(rng, 60), "source": "b"},
    ]


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
