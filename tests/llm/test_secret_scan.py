"""All credentials in these tests are fake and grant no access."""

import hashlib
import re
from random import Random

from pyspark.sql.functions import col

from tests.builders import records, values
from tests.llm.corpus import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillbook.llm.queries import secret_findings
from tillbook.llm.secret_scan import OwnershipThresholds, scan_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_TYPES = ("assign", "access", "hex")
DIGEST_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def digest_by_hand(row: dict) -> tuple:
    text = row.get("text") or ""
    matches = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (match.start(), type_index, match.end())
        for type_index, type_matches in enumerate(matches)
        for match in type_matches
    )
    serialized_spans = ",".join(
        f"{SECRET_TYPES[type_index]}:{start}:{end}" for start, type_index, end in spans
    )
    return (
        row.get("doc_id"),
        *map(len, matches),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def collect_secrets_by_doc(spark, rows, **options) -> dict:
    findings_df = scan_secrets(
        documents(spark, rows), col("source"), col("lang"), **options
    )
    return {row["doc_id"]: row["secrets"] for row in records(findings_df)}


def test_sample_corpus_spans_match_regex_reference(spark, large_shop_dir):
    expected = sort_rows(map(digest_by_hand, read_parquet_rows(large_shop_dir)))
    assert (
        collect_sorted_tuples(secret_findings(spark, large_shop_dir), *DIGEST_COLUMNS)
        == expected
    )


def test_edge_case_and_fuzzed_text_spans_match_regex_reference(spark, tmp_path):
    rng = Random(3)
    fragments = [
        "Token",
        "api_KEY",
        "passwd",
        "\u017fecret",
        "to\u212aen",
        "AKIA",
        "Q7" * 4,
        "ab12cd34ef56",
        "x1",
    ]
    fragments += "=:= \"'\n😀"
    rows = make_edge_case_rows() + numbered(
        "".join(rng.choices(fragments, k=60)) for _ in range(600)
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = sort_rows(map(digest_by_hand, rows))
    assert (
        collect_sorted_tuples(secret_findings(spark, str(tmp_path)), *DIGEST_COLUMNS)
        == expected
    )
    assert all(
        any(digest[count_index] for digest in expected) for count_index in (1, 2, 3)
    )


def test_spans_use_code_point_offsets_and_extra_secret_types_are_additive(
    spark, tmp_path
):
    text = f"😀 secret: '{'5e' * 12}' postgres://app:m4deUp9z@db.invalid AKIA{'Z' * 15} token=short"
    documents(spark, numbered([text])).write.parquet(f"{tmp_path}/documents.parquet")
    actual = values(
        secret_findings(spark, str(tmp_path)), "spans", "verdicts", "n_live"
    )
    assert actual == [
        ("assign:2:35,hex:11:35,url:45:61", "placeholder,placeholder,live", 1)
    ]


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    locations_by_secret = {
        "password=q8Zr41xw": [("ann", "app")] * 30 + [("ann", "site")],
        "password=k3Lm72vb": [("ann", "app"), ("bo", "app")],
        "password=t5Yu90pe": [("ann", "app"), ("bo", "app"), (None, None)],
        "password=n6Hj28sd": [
            ("ann", "app"),
            ("ann", "site"),
            ("ann", "docs"),
            ("bo", "app"),
        ],
        "password=changeme1": [("ann", "app")],
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": owner, "lang": repository}
        for doc_id, (text, locations) in enumerate(locations_by_secret.items())
        for owner, repository in locations
    ]
    secrets_by_doc = collect_secrets_by_doc(
        spark,
        rows,
        ownership=OwnershipThresholds(example_owners=3, example_repositories=4),
    )
    assert [
        (secret["n_owners"], secret["n_repositories"], secret["verdict"])
        for _, [secret] in sorted(secrets_by_doc.items())
    ] == [
        (1, 2, "live"),
        (2, 2, "shared"),
        (3, 3, "example"),
        (2, 4, "example"),
        (1, 1, "placeholder"),
    ]
    assert "q8Zr41xw" not in repr(secrets_by_doc)


def test_extra_secret_type_is_reported_unless_widely_copied(spark):
    unique_token = "Bearer m4deUpT0kenOfOneOwner"
    copied_token = "Bearer m4deUpT0kenOfAManual"
    rows = [
        {"doc_id": doc_id, "text": copied_token, "source": str(doc_id)}
        for doc_id in range(3)
    ]
    secrets_by_doc = collect_secrets_by_doc(
        spark, [*rows, {"doc_id": 3, "text": f"{copied_token} {unique_token}"}]
    )
    assert [(secret["kind"], secret["start"]) for secret in secrets_by_doc.pop(3)] == [
        ("bearer", 28)
    ]
    assert secrets_by_doc == {0: [], 1: [], 2: []}


def test_empty_input_returns_no_secrets(spark):
    assert collect_secrets_by_doc(spark, []) == {}
