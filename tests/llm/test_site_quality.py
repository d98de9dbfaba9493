import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import records
from tests.llm.corpus import sort_rows, make_edge_case_rows, collect_sorted_tuples
from tillbook.llm.queries import read_corpus_table, source_site
from tillbook.llm.site_quality import (
    Site,
    TextClassifier,
    classify_quality,
    drop_low_quality,
    fit_text_classifier,
    with_site_priors,
)
from tillbook.llm.statistics import FEATURES

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_predictions_match_labels(spark, large_shop_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, large_shop_dir, name)
        for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        corpus_df,
        fit_text_classifier(corpus_df, labels_df.where("doc_id % 2 = 0")),
        source_site(),
    )
    held_out = records(
        predictions_df.select("doc_id", "kept").join(
            labels_df.where("doc_id % 2 = 1"), "doc_id"
        )
    )
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        assert (
            np.mean(
                [
                    row["kept"] == bool(quality)
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > min_recall
        )


def test_site_priors_have_lower_error_than_single_level_means(spark):
    rng = np.random.default_rng(0)
    rows = [
        (host, path, path_rate, float(rng.random() < path_rate))
        for host, host_rate in enumerate(rng.beta(4, 3, 150))
        for path, path_rate in enumerate(
            rng.beta(10 * host_rate, 10 * (1 - host_rate), 5)
        )
        for _ in range(rng.choice([2, 4, 30]))
    ]
    probabilities_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["host", "path", "share", "chance"])
    )
    priors_pdf = with_site_priors(probabilities_df).toArrow().to_pandas()

    def mean_squared_error(estimate) -> float:
        return ((estimate - priors_pdf["share"]) ** 2).mean()

    def leave_one_out_mean(*group_cols: str) -> pd.Series:
        grouped = priors_pdf.groupby(list(group_cols))["chance"]
        return (grouped.transform("sum") - priors_pdf["chance"]) / (
            grouped.transform("size") - 1
        )

    baselines = [
        priors_pdf["chance"].mean(),
        leave_one_out_mean("host"),
        leave_one_out_mean("host", "path"),
    ]
    assert len(priors_pdf) == len(rows)
    assert mean_squared_error(priors_pdf["path_prior"]) < 0.6 * min(
        map(mean_squared_error, baselines)
    )


def test_site_prior_determines_verdict_only_for_ambiguous_text(spark):
    """Use a length-only classifier: three words are ambiguous, one is low quality and thirty are high quality."""
    means = np.zeros(len(FEATURES))
    weights = np.zeros(len(FEATURES) + 1)
    means[0], weights[0] = np.log(4), 12
    length_classifier = TextClassifier(
        means, np.ones(len(FEATURES)), weights, prior_log_odds=0
    )
    bad, ambiguous, good = "w", "w w w", "w " * 30
    # The URLs are fictitious.
    background_texts = {
        "good.test/a": good,
        "good.test/b": good,
        "bad.test/a": bad,
        "bad.test/b": bad,
    }
    background_texts |= {"mixed.test/docs": good, "mixed.test/ads": bad}
    cases = [
        (site, ambiguous)
        for site in (
            "www.good.test/a",
            "m.bad.test/a",
            "mixed.test/docs",
            "mixed.test/ads",
        )
    ]
    cases += [
        ("good.test/new", ambiguous),
        ("bad.test/new", ambiguous),
        ("bad.test/a", good),
        ("good.test/a", bad),
    ]
    cases += [("alone.test/a", ambiguous)]
    rows = [
        (None, f"https://{site}/page", text) for site, text in background_texts.items()
    ] * 40
    rows += [
        (doc_id, f"http://{site}/page?x=1", text)
        for doc_id, (site, text) in enumerate(cases)
    ]
    pages_df = spark.createDataFrame(rows, "doc_id bigint, url string, text string")

    actual = records(
        classify_quality(pages_df, length_classifier, Site.of_url(col("url")))
        .dropna()
        .orderBy("doc_id")
    )
    assert [row["kept"] for row in actual[:8]] == [True, False] * 4
    assert (
        actual[0]["path_prior"]
        > actual[4]["path_prior"]
        == actual[4]["host_prior"]
        > 0.55
    )
    assert actual[8]["path_prior"] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "given",
    [[], [(7, 0)], [(7, 1), (6, 1), (2**63 - 1, 0), (1, 0), (None, 1), (3, None)]],
)
def test_edge_case_rows_are_classified_and_filtered_consistently(
    spark, odd_documents, given
):
    classifier = fit_text_classifier(
        odd_documents, spark.createDataFrame(given, LABELS_SCHEMA)
    )
    verdicts = collect_sorted_tuples(
        classify_quality(odd_documents, classifier, source_site()),
        "doc_id",
        "kept",
        "quality",
    )
    assert sort_rows(doc_id for doc_id, _, _ in verdicts) == sort_rows(
        row.get("doc_id") for row in make_edge_case_rows()
    )
    assert all(0 <= quality <= 1 for _, _, quality in verdicts)
    assert all(is_kept for _, is_kept, _ in verdicts) == (len(given) < 2)
    filtered_df = drop_low_quality(odd_documents, classifier, source_site())
    assert filtered_df.columns == odd_documents.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, is_kept, _ in verdicts if is_kept
    )


def test_empty_input_returns_no_verdicts(spark, no_documents):
    classifier = fit_text_classifier(
        no_documents, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert classify_quality(no_documents, classifier, source_site()).count() == 0
