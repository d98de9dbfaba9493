import itertools
import subprocess
import sys
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.builders import values
from tests.llm.corpus import collect_sorted_tuples, words_of
from tillbook.llm import (
    chat_format,
    decontamination,
    passages,
    secret_scan,
    token_counts,
    token_files,
)
from tillbook.llm import documents as docs
from tillbook.llm.components import connected_components
from tillbook.llm.shuffles import (
    interim_tables,
    join_group_stats,
    join_with_salted_hot_keys,
    with_offsets,
)
from tillbook.llm.texts import Texts
from tillbook.sources.files import SharedPath


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é😀 \t\n\u00a0", max_size=40), min_size=1, max_size=8))
def test_splits_words_and_hashes_match_iff_words_match(input_texts):
    texts = Texts.of(pa.array(["before", *input_texts])[1:])
    words = texts.words()
    actual = [
        texts.buffer[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        actual[start:end] for start, end in itertools.pairwise(words.bounds)
    ] == list(map(words_of, input_texts))
    hashes = texts.hashes(words).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


def test_slices_preserve_whole_texts_and_order():
    batch = pa.record_batch({"text": ["", "a" * 30, "b", "c" * 4, "d" * 4, "e" * 4]})
    slices = [
        part["text"].to_pylist()
        for part in docs.iter_text_slices([batch, batch.slice(0, 0)], size=10)
    ]
    assert list(itertools.chain(*slices)) == batch["text"].to_pylist()
    assert len(slices) == 3


def test_replaces_invalid_utf8_bytes(spark):
    assert values(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text").select(docs.text()),
        "text",
    ) == ["a\ufffdb"]


@pytest.mark.parametrize("hot_keys", [1, 5, 20_000])
def test_join_group_stats_attaches_stats_without_partition_skew(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr("tillbook.llm.shuffles.MAX_HOT_KEYS", hot_keys)
    df = spark.range(3000, numPartitions=10).withColumn(
        "k", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    joined_df = join_group_stats(
        df, df.groupBy("k").agg(count("*").alias("n_rows")), ["k"]
    )
    assert values(joined_df, "id", "n_rows") == [
        (row_id, 1 if row_id % 3 else 1000) for row_id in range(3000)
    ]
    if hot_keys > 3:
        assert (
            max(
                values(
                    joined_df.filter("k = -1").groupBy(spark_partition_id()).count(),
                    "count",
                )
            )
            == 100
        )


def test_salted_join_matches_plain_join_and_splits_hot_key_without_aqe(spark):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", False)
    df = no_aqe_spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    lookup_df = no_aqe_spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (3, "d"), (None, "e")], "k bigint, v string"
    )
    joined_df = join_with_salted_hot_keys(
        df, lookup_df, "k", df.groupBy("k").agg(count("*").alias("n_rows")), col("id")
    )
    assert collect_sorted_tuples(joined_df, "id", "v") == collect_sorted_tuples(
        df.join(lookup_df, "k"), "id", "v"
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 5000


def test_offsets_accumulate_across_buckets_within_each_group(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS g", "id DIV 7 AS b", "id AS size")
    expected = [(row_id, sum(range(row_id % 2, row_id, 2))) for row_id in range(40)]
    assert (
        values(with_offsets(df, ["g"], "b", ["id"], "size"), "id", "offset") == expected
    )


def test_finds_connected_components_of_chain_star_and_pair(spark):
    chain = Random(1).sample(range(-500, 500), 150)
    star = range(1000, 1200)
    edges = [
        *itertools.pairwise(chain),
        *((1199, leaf) for leaf in star[:-1]),
        (2**63 - 1, -(2**63)),
    ]
    with interim_tables(spark) as materialize:
        actual = collect_sorted_tuples(
            connected_components(
                materialize(spark.createDataFrame(edges, "a long, b long")), materialize
            ),
            "*",
        )
    components = [
        sorted(node for node, label in actual if label == root)
        for root in {root for _, root in actual}
    ]
    assert sorted(components) == [[-(2**63), 2**63 - 1], sorted(chain), list(star)]


def test_interim_tables_are_deleted_on_context_exit(spark):
    with interim_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
    assert {SharedPath(spark, file).exists() for file in files} == {False}


def test_tasks_unpickle_without_package_installed(tmp_path):
    tasks = [
        chat_format._repair_part,
        decontamination._extract_seeds,
        passages._verify_links,
        passages._build_window_chunk,
    ]
    tasks += [
        secret_scan._scan_batch,
        token_counts._count_batch_tokens,
        token_files._write_partition,
        token_files._read_partition,
    ]
    unpickle_script = "import pickle, sys; sys.modules['tillbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
    )
