import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import records, values
from tests.llm.corpus import read_parquet_rows
from tests.llm.test_decontamination import brute_force_flags
from tests.llm.test_mixing import compute_expected_targets, count_words_by_source
from tests.llm.test_simhash import brute_force_groups
from tillbook.llm.queries import read_corpus_table


def run_stages_separately(spark, docs_df, data_dir: str, folder) -> list[list[dict]]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert (
            output_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
        results.append(pq.read_table(f"{folder}/{name}").to_pylist())
        docs_df = output_df
    return results


@pytest.fixture(scope="module")
def stages(spark, shop_dir, tmp_path_factory):
    return run_stages_separately(
        spark,
        read_corpus_table(spark, shop_dir),
        shop_dir,
        tmp_path_factory.mktemp("stages"),
    )


def ids(rows: list[dict]) -> list:
    return [row["doc_id"] for row in rows]


def test_each_stage_transforms_previous_stage_output(shop_dir, stages):
    filtered, deduplicated, decontaminated, mixed, tokens = stages
    confusion_matrix = Counter(
        (label["quality"], label["doc_id"] in ids(filtered))
        for label in read_parquet_rows(shop_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )

    assert sorted(ids(deduplicated)) == sorted(
        {group for _, _, group in brute_force_groups(filtered)}
    )
    benchmark_items = [
        tuple(row.values()) for row in read_parquet_rows(shop_dir, "benchmark")
    ]
    assert sorted(ids(decontaminated)) == sorted(
        row[0] for row in brute_force_flags(deduplicated, benchmark_items) if not row[1]
    )
    assert len(decontaminated) < len(deduplicated) < len(filtered)

    assert (
        all(row in decontaminated for row in mixed)
        and max(Counter(ids(mixed)).values()) <= 3
    )
    sampled_words = count_words_by_source(mixed)
    for source, target in compute_expected_targets(decontaminated).items():
        max_doc_words = max(
            len(row["text"].split())
            for row in decontaminated
            if row["source"] == source
        )
        assert abs(sampled_words[source] - target) <= max_doc_words / 2 + 1

    tokens = sorted(tokens, key=lambda row: row["start"])
    assert ids(tokens) == ids(mixed) != sorted(ids(mixed))
    assert [row["start"] for row in tokens[1:]] == list(
        itertools.accumulate(row["n_tokens"] for row in tokens[:-1])
    )


def test_output_is_unchanged_by_executor_loss_after_each_write(
    spark, shop_dir, stages, tmp_path, monkeypatch, lose_executors
):
    writer_cls = type(spark.range(1).write)
    write_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls, "parquet", lambda *args: (write_parquet(*args), lose_executors())
    )
    actual = records(
        corpus_pipeline.run(spark, shop_dir, str(tmp_path)).orderBy("start")
    )
    assert actual == sorted(stages[-1], key=lambda row: row["start"])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["index", "tokens"]


@pytest.mark.parametrize(
    ("stage", "shuffles"),
    [(corpus_pipeline.deduplicate, 1), (corpus_pipeline.mix_sources, 2)],
)
def test_stage_avoids_unnecessary_text_shuffles(
    spark, shop_dir, capsys, stage, shuffles
):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stage(
        no_broadcast_spark, read_corpus_table(no_broadcast_spark, shop_dir), shop_dir
    ).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == shuffles


def test_all_stages_handle_edge_case_rows(spark, odd_documents, tmp_path):
    spark.createDataFrame([(None, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, "la " * 13)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    filtered, deduplicated, decontaminated, mixed, tokens = run_stages_separately(
        spark, odd_documents, str(tmp_path), tmp_path
    )
    assert list(map(len, (filtered, deduplicated, decontaminated))) == [14, 10, 9]
    assert ids(sorted(tokens, key=lambda row: row["start"])) == ids(mixed)


def test_all_stages_handle_empty_input(spark, no_documents, shop_dir, tmp_path):
    assert run_stages_separately(spark, no_documents, shop_dir, tmp_path) == [[]] * 5


def test_in_memory_rows_are_encoded_in_id_order(spark, shop_dir):
    docs_df = spark.createDataFrame([(2, "b"), (1, None)], "doc_id long, text string")
    assert values(
        corpus_pipeline.write_tokens(spark, docs_df, shop_dir), "doc_id", "start"
    ) == [(1, 0), (2, 1)]
