"""Credential scanning that uses ownership counts to distinguish live secrets from copied examples.

A key from a tutorial appears under many unrelated owners, while a leaked key appears under one, however often that
owner repeats it. Each candidate is therefore hashed, and the distinct owners and repositories of every hash
are counted across the corpus. Neither texts nor plaintext secrets are shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm import documents as docs
from tillbook.llm.shuffles import join_group_stats
from tillbook.sources.scratch import checkpoint_dataframe


class SecretPattern(NamedTuple):
    """A regex whose last group (or whole match, if it has none) is a secret when at least ``min_length`` long."""

    name: str
    pattern: str
    min_length: int = 1


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Matches of these patterns are reported unless they are classified as placeholders or examples.
EXTENDED_PATTERNS = (
    SecretPattern(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretPattern("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]{16,})"),
    SecretPattern("url", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    SecretPattern("random", r"[A-Za-z0-9+_]{32,}"),
)

KIND_NAMES = [pattern.name for pattern in BASE_PATTERNS + EXTENDED_PATTERNS]
MIN_ENTROPY_BITS = 2.5

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|password|your|xxxx|123456|abcdef",
    re.IGNORECASE,
)
_CANDIDATES_SCHEMA = "array<struct<start: int, kind: int, end: int, secret_hash: string, looks_live: boolean>>"


@dataclass(frozen=True)
class OwnershipThresholds:
    """Minimum counts at which a secret is an example. Either suffices, but the repository count needs multiple owners."""

    example_owners: int = 3
    example_repositories: int = 10

    def verdict(self) -> Column:
        is_shared = col("n_owners") > 1
        is_example = col("n_owners") >= self.example_owners
        is_example |= is_shared & (col("n_repositories") >= self.example_repositories)
        return (
            when(is_example, "example")
            .when(~col("looks_live"), "placeholder")
            .when(is_shared, "shared")
            .otherwise("live")
        )


def _looks_live(secret: str) -> bool:
    """Check that the secret has both letters and digits, enough Shannon entropy, and no placeholder words."""
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    has_min_entropy = -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS
    has_letters_and_digits = any(map(str.isdigit, secret)) and any(
        map(str.isalpha, secret)
    )
    return (
        has_min_entropy
        and has_letters_and_digits
        and not _PLACEHOLDER_PATTERN.search(secret)
    )


def _candidates(text: str, patterns: list[SecretPattern]) -> Iterator[tuple]:
    """Yield candidate secrets. Base matches may overlap, but an extended match must not overlap an earlier candidate."""
    covered = bytearray(len(text))
    for pattern in patterns:
        for match in re.finditer(pattern.pattern, text, re.ASCII):
            secret, (start, end) = match[match.re.groups], match.span()
            if len(secret) >= pattern.min_length and (
                pattern in BASE_PATTERNS or covered.find(1, start, end) < 0
            ):
                covered[start:end] = b"\1" * (end - start)
                secret_hash = hashlib.sha256(secret.encode()).hexdigest()[:32]
                yield start, KIND_NAMES.index(
                    pattern.name
                ), end, secret_hash, _looks_live(secret)


def _scan_batch(batch: pa.RecordBatch) -> dict:
    """Prefilter all texts with Arrow's linear-time regex engine, then locate matches in Python for the few that pass."""
    patterns_by_row: list[list[SecretPattern]] = [[] for _ in range(batch.num_rows)]
    for pattern in BASE_PATTERNS + EXTENDED_PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], pattern.pattern)
        ).to_pylist():
            patterns_by_row[row].append(pattern)
    candidates = [
        list(_candidates(batch["text"][row].as_py(), patterns)) if patterns else []
        for row, patterns in enumerate(patterns_by_row)
    ]
    return {
        **{name: batch[name] for name in ("doc_id", "owner", "repository")},
        "candidates": candidates,
    }


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Count rows, owners and repositories per secret, aggregating in stages to avoid skew from common secrets."""
    repository_counts = candidates.groupBy("secret_hash", "owner", "repository").agg(
        F.count("*").alias("n_rows")
    )
    total_rows = F.sum("n_rows").alias("n_rows")
    owner_counts = repository_counts.groupBy("secret_hash", "owner").agg(
        total_rows, F.count("*").alias("n_repositories")
    )
    return owner_counts.groupBy("secret_hash").agg(
        total_rows,
        F.count("*").alias("n_owners"),
        F.sum("n_repositories").alias("n_repositories"),
    )


def scan_secrets(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    ownership: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset and then in ``KIND_NAMES`` order.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of the whole match in code points, a
    ``secret_hash``, the corpus-wide ``n_owners`` and ``n_repositories``, and a ``verdict``: ``example``,
    ``placeholder``, ``shared`` (between a few owners) or ``live``. Repositories with the same name but different
    owners are distinct. Null counts as a separate owner or repository. Duplicate rows and null ids each get a
    result without inflating the owner count, and a null or empty text has no secrets.
    """
    ownership_columns = {"owner": owner, "repository": repository}
    ownership_hashes = [
        xxhash64(column.cast("string")).alias(name)
        for name, column in ownership_columns.items()
    ]
    schema = f"doc_id bigint, owner bigint, repository bigint, candidates {_CANDIDATES_SCHEMA}"
    scanned = docs.map_texts(
        documents.select(docs.doc_id(), docs.text(), *ownership_hashes),
        _scan_batch,
        schema,
    )
    indexed = checkpoint_dataframe(
        scanned.withColumn("row", monotonically_increasing_id())
    )

    candidates = indexed.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )
    with_ownership = join_group_stats(
        candidates, checkpoint_dataframe(_count_ownership(candidates)), ["secret_hash"]
    )
    is_reported = (col("kind") < len(BASE_PATTERNS)) | ownership.verdict().isin(
        "live", "shared"
    )
    secret = struct(
        get(lit(KIND_NAMES), col("kind")).alias("kind"),
        *("start", "end", "secret_hash", "n_owners", "n_repositories"),
        ownership.verdict().alias("verdict"),
    )
    sorted_secrets = sort_array(
        collect_list(when(is_reported, struct("start", "kind", secret.alias("secret"))))
    )
    findings = (
        with_ownership.groupBy("row", "doc_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
        .drop("row")
    )
    empty_array = array().cast(findings.schema["secrets"].dataType)
    return findings.unionByName(
        indexed.filter(size("candidates") == 0).select(
            "doc_id", empty_array.alias("secrets")
        )
    )
