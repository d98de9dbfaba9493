from collections import defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import bool_or, col

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    make_delta,
    event,
    records,
    utc,
    values,
    write_tables,
)
from tests.comparison import query_duckdb
from tillbook.plans import defaults
from tillbook.plans.detection.checks import spike_checks
from tillbook.plans.models.classifier import (
    SpikeClassifier,
    build_scenario_examples,
    spike_classifier,
    train_and_compare,
)
from tillbook.plans.models.failure_risk import (
    order_failure_model,
    risk_adjusted_failure_checks,
)
from tillbook.plans.models.forecast import (
    revenue_forecast_accuracy,
    revenue_seasonal_forecast,
)
from tillbook.plans.models.outliers import unlabelled_anomaly_scores
from tillbook.sources.datasets import read_scenarios
from tillbook.sources.tables import MINUTE_DELTAS, RAW_ORDERS

SPLIT = defaults.CLASSIFIER_SPLIT


def compute_f1(counts):
    return 2 * counts["tp"] / (2 * counts["tp"] + counts["fp"] + counts["fn"])


def collect_scores(df):
    return [score for *_, score in values(df, "scenario_id", "detector", "score")]


def test_classifier_outperforms_rules_on_holdout_and_scores_match_after_reload(
    spark, large_shop_dir, tmp_path, reports
):
    cases_df, history_df = read_scenarios(spark, large_shop_dir)
    report = train_and_compare(
        cases_df, history_df, SPLIT, str(tmp_path / "model"), reports
    )
    assert [
        compute_f1(detector["model"]) > compute_f1(detector["rule"])
        for detector in report.summary["detectors"]
    ] == [True, True]

    holdout_df = build_scenario_examples(
        cases_df.where(col("window_start") >= SPLIT), history_df
    )
    loaded_model = SpikeClassifier.load(spark, str(tmp_path / "model"))
    assert collect_scores(loaded_model.score(holdout_df)) == pytest.approx(
        collect_scores(report.rows)
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, shop_dir, tmp_path, reports):
    cases_df, history_df = read_scenarios(spark, shop_dir)
    is_holdout = col("window_start") >= SPLIT
    flipped_df = cases_df.withColumns(
        {name: col(name) != is_holdout for name in ("failure_label", "revenue_label")}
    )
    flipped_report = train_and_compare(
        flipped_df, history_df, SPLIT, str(tmp_path / "model"), reports
    )
    assert collect_scores(flipped_report.rows) == pytest.approx(
        collect_scores(spike_classifier(spark, shop_dir))
    )


def test_classifier_falls_back_to_rules_without_training_data(
    spark, awkward_dir, tmp_path, reports
):
    model_path = str(tmp_path / "model")
    rows = records(
        train_and_compare(
            *read_scenarios(spark, awkward_dir), utc("1960-01-01"), model_path, reports
        ).rows
    )
    assert {(row["predicted"], row["rule_status"] == "flagged") for row in rows} == {
        (True, True),
        (False, False),
    }
    assert SpikeClassifier.load(spark, model_path).corrections is None


def test_classifier_scores_every_edge_case(spark, awkward_dir):
    cases_df, _ = read_scenarios(spark, awkward_dir)
    scores = collect_scores(spike_classifier(spark, awkward_dir))
    assert len(scores) == 2 * cases_df.where(col("window_start") >= SPLIT).count()
    assert all(0 <= score <= 1 for score in scores)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


@pytest.mark.parametrize(
    ("dataset", "slack"), [("shop_dir", 0.05), ("large_shop_dir", 0.02)]
)
def test_failure_model_auc_is_comparable_to_payment_method_baseline(
    spark, request, dataset, slack
):
    data_dir = request.getfixturevalue(dataset)
    sql = """
        SELECT event_id, status = 'failed' AS failed, event_timestamp < '2026-03-13' AS trains,
            coalesce(avg(failed::INT) FILTER (trains) OVER (PARTITION BY payment_method),
                avg(failed::INT) FILTER (trains) OVER ()) AS method_risk
        FROM landed_orders WHERE status IN ('completed', 'pending', 'failed') QUALIFY NOT trains
    """
    baseline_pdf = query_duckdb(data_dir, sql).to_pandas()
    predictions_pdf = order_failure_model(spark, data_dir).toArrow().to_pandas()
    joined_pdf = baseline_pdf.merge(predictions_pdf, on=["event_id", "failed"])
    assert len(joined_pdf) == len(baseline_pdf) == len(predictions_pdf)
    baseline_auc = compute_roc_auc(joined_pdf.failed, joined_pdf.method_risk)
    assert (
        compute_roc_auc(joined_pdf.failed, joined_pdf.failure_probability)
        >= baseline_auc - slack
    )


@pytest.mark.parametrize("split", [datetime(2026, 3, 13), datetime(1960, 1, 1)])
def test_failure_probability_is_valid_for_edge_cases_and_without_training_data(
    spark, awkward_dir, split
):
    probabilities = values(
        order_failure_model(spark, awkward_dir, split=split), "failure_probability"
    )
    assert 0 < probabilities[0] <= probabilities[-1] < 1


def test_high_risk_order_mix_is_not_flagged_as_failure_spike(spark, tmp_path):
    day = datetime(2026, 3, 14)
    groups = [
        (day - 5 * ONE_DAY, "card", 500, 25),
        (day - 5 * ONE_DAY, "credit", 500, 300),
    ]
    groups += [
        (day, "credit", 40, 24),
        (day + ONE_MINUTE, "card", 40, 24),
        (day + 2 * ONE_MINUTE, "card", 9, 9),
    ]
    outcomes = [
        (ts, method, index < failed_count)
        for ts, method, size, failed_count in groups
        for index in range(size)
    ]
    orders = [
        event(
            number,
            ts,
            payment_method=method,
            status="failed" if is_failed else "completed",
        )
        for number, (ts, method, is_failed) in enumerate(outcomes)
    ]
    checks_df = risk_adjusted_failure_checks(
        spark, write_tables(tmp_path, {RAW_ORDERS: orders})
    )
    statuses = [status for _, status in values(checks_df, "window_start", "status")]
    assert statuses == ["normal", "flagged", "insufficient_data"]


@pytest.mark.parametrize(
    "dataset", ["shop_dir", "large_shop_dir", "awkward_dir", "empty_dir"]
)
def test_forecast_matches_least_squares_fit_per_series(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = """
        SELECT dimension, dimension_value, date_trunc('hour', window_start) AS hour, sum(completed_revenue) AS revenue
        FROM minute_deltas WHERE dimension <> 'product' GROUP BY ALL
    """
    series = defaultdict(dict)
    for row in query_duckdb(data_dir, sql).to_pylist():
        hour = (row["hour"] - defaults.FORECAST_CUTOFF) // ONE_HOUR
        series[row["dimension"], row["dimension_value"]][hour] = row["revenue"]

    def build_design_matrix(hours):
        days = np.array(hours) / 24
        return np.column_stack(
            [
                np.ones_like(days),
                days,
                np.sin(2 * np.pi * days),
                np.cos(2 * np.pi * days),
            ]
        )

    expected = []
    for key, revenue in sorted(series.items()):
        training_hours = [hour for hour in revenue if hour < 0]
        if (
            len(training_hours) >= 25
            and len({hour % 24 for hour in training_hours}) >= 3
        ):
            coefficients = np.linalg.lstsq(
                build_design_matrix(training_hours),
                [float(revenue[hour]) for hour in training_hours],
            )[0]
            for hour, forecast in enumerate(
                build_design_matrix(range(24)) @ coefficients
            ):
                start = defaults.FORECAST_CUTOFF + hour * ONE_HOUR
                expected.append(
                    (
                        *key,
                        start,
                        pytest.approx(forecast, rel=1e-8),
                        revenue.get(hour),
                        len(training_hours),
                    )
                )
    forecast_df = revenue_seasonal_forecast(spark, data_dir)
    assert values(forecast_df, *forecast_df.columns) == expected


def test_forecast_requires_25_training_hours_and_3_distinct_hours_of_day(
    spark, tmp_path
):
    hours_back = {
        "enough": range(1, 26),
        "too few": range(1, 25),
        "three times of day": [
            24 * day + hour for day in range(9) for hour in (1, 2, 3)
        ],
        "two times of day": [24 * day + hour for day in range(20) for hour in (1, 2)],
    }
    rows = [
        make_delta(
            defaults.FORECAST_CUTOFF - lag * ONE_HOUR,
            1,
            1,
            1000 - lag,
            0,
            dimension="category",
            dimension_value=name,
        )
        for name, hours in hours_back.items()
        for lag in hours
    ]
    forecast_df = revenue_seasonal_forecast(
        spark, write_tables(tmp_path, {MINUTE_DELTAS: rows})
    )
    assert values(forecast_df, "dimension_value", "forecast_revenue") == [
        (name, pytest.approx(1000 + hour))
        for name in ("enough", "three times of day")
        for hour in range(24)
    ]


def test_forecast_outperforms_seasonal_naive_on_linear_trend_but_not_oscillating_series(
    spark, tmp_path
):
    revenues = {
        "drifting": {
            hour: 1000 + hour for hour in range(-72, 24) if hour not in (-20, 5)
        },
        "jagged": {hour: 1000 + hour + 500 * (hour % 2) for hour in range(-72, 24)},
        "free": dict.fromkeys(range(-72, 24), 0),
        "discontinued": dict.fromkeys(range(-72, 0), 10),
    }
    rows = [
        make_delta(
            defaults.FORECAST_CUTOFF + hour * ONE_HOUR,
            1,
            1,
            revenue,
            0,
            dimension="category",
            dimension_value=name,
        )
        for name, revenue_by_hour in revenues.items()
        for hour, revenue in revenue_by_hour.items()
    ]
    data_dir = write_tables(tmp_path, {MINUTE_DELTAS: rows})
    jagged_rows = records(
        revenue_seasonal_forecast(spark, data_dir).where("dimension_value = 'jagged'")
    )
    jagged_mae = np.mean(
        [
            abs(row["forecast_revenue"] - float(row["actual_revenue"]))
            for row in jagged_rows
        ]
    )
    accuracy_df = revenue_forecast_accuracy(spark, data_dir)
    assert jagged_mae > 200
    assert values(accuracy_df, *accuracy_df.columns[1:]) == [
        ("drifting", 22, pytest.approx(0, abs=1e-6), 24.0, pytest.approx(1)),
        ("free", 24, 0.0, 0.0, None),
        (
            "jagged",
            24,
            pytest.approx(jagged_mae),
            24.0,
            pytest.approx(1 - jagged_mae / 24),
        ),
    ]


def test_injected_anomalies_rank_highest_despite_daily_peak(spark, tmp_path):
    rng = Random(5)
    injected_anomalies = {
        100: "volume",
        300: "failures",
        500: "order_value",
        700: "category_mix",
    }
    rows = []
    for offset in range(900):
        minute, anomaly_type = NOON + offset * ONE_MINUTE, injected_anomalies.get(
            offset
        )
        order_count = (
            5
            if anomaly_type == "volume"
            else rng.randrange(90, 110) * (5 if minute.hour == 18 else 1)
        )
        failed_count = sum(
            rng.random() < (0.7 if anomaly_type == "failures" else 0.1)
            for _ in range(order_count)
        )
        revenue = sum(
            rng.randrange(50, 150) for _ in range(order_count - failed_count)
        ) * (4 if anomaly_type == "order_value" else 1)
        toy_count = sum(
            rng.random() < (0.9 if anomaly_type == "category_mix" else 0.2)
            for _ in range(order_count)
        )
        rows.append(
            make_delta(
                minute, order_count, order_count - failed_count, revenue, failed_count
            )
        )
        for name, count in (("toys", toy_count), ("food", order_count - toy_count)):
            rows.append(
                make_delta(
                    minute, count, 0, 0, 0, dimension="category", dimension_value=name
                )
            )
    scores_df = unlabelled_anomaly_scores(
        spark, write_tables(tmp_path, {MINUTE_DELTAS: rows})
    )
    top_anomalies = values(
        scores_df.where("anomaly_rank <= 4"), "window_start", "main_signal"
    )
    assert top_anomalies == [
        (NOON + offset * ONE_MINUTE, anomaly_type)
        for offset, anomaly_type in injected_anomalies.items()
    ]


def test_unsupervised_model_scores_rule_flagged_minutes_higher(spark, large_shop_dir):
    checks_df = spike_checks(spark, large_shop_dir).where(
        "status != 'insufficient_data'"
    )
    flags_df = checks_df.groupBy("window_start").agg(
        bool_or(col("status") == "flagged").alias("flagged")
    )
    joined_pdf = (
        unlabelled_anomaly_scores(spark, large_shop_dir)
        .join(flags_df, "window_start")
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(joined_pdf.flagged, joined_pdf.anomaly_score) > 0.85


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_edge_case_minutes_get_finite_scores_and_unique_ranks(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    minute_count = query_duckdb(
        data_dir,
        "SELECT DISTINCT window_start FROM minute_deltas WHERE dimension = 'all'",
    ).num_rows
    ranked_scores = values(
        unlabelled_anomaly_scores(spark, data_dir), "anomaly_rank", "anomaly_score"
    )
    assert [rank for rank, _ in ranked_scores] == list(range(1, minute_count + 1))
    assert all(np.isfinite(score) for _, score in ranked_scores)
    assert [score for _, score in ranked_scores] == sorted(
        (score for _, score in ranked_scores), reverse=True
    )
