from itertools import groupby, product
from random import Random

import pytest

from tests.brute_force import get_expected_status
from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    append,
    make_delta,
    make_dataframe,
    records,
    values,
)
from tillbook.functions.spike_rules import DETECTORS
from tillbook.operators.minutes import (
    SERIES_KEY,
    get_current_minutes,
    filter_by_dimension,
)
from tillbook.operators.spikes import check_minutes
from tillbook.plans.detection.evaluation import score_rules
from tillbook.plans.detection.incident_free import (
    check_without_incidents,
    incident_free_baseline,
)
from tillbook.plans.detection.passes import run_detector_pass
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import (
    CHECKS,
    HEARTBEAT,
    MINUTE_DELTAS,
    SCENARIO_CASES,
    SCENARIO_HISTORY,
)
from tillbook.streaming.drills import InjectedCommitError, FailingCommitStore

NORMAL = "normal"
FLAGGED = "flagged"
ABSTAINS = "insufficient_data"


def history(minutes=10, orders=20, revenues=(1000,), until=NOON):
    lags = range(1, minutes + 1)
    return [
        make_delta(
            until - lag * ONE_MINUTE, orders, 1, revenues[lag % len(revenues)], 1
        )
        for lag in lags
    ]


def make_noon_deltas(orders=20, failed=1, revenue=1000):
    return [make_delta(NOON, orders, 0, revenue, failed)]


OUT_OF_BASELINE_DELTAS = [
    make_delta(NOON + offset * ONE_MINUTE, 500, 0, 100_000, 500) for offset in (1, -61)
]

# Scenario name -> (series rows, expected failure status at noon, expected revenue status at noon).
SCENARIOS = {
    "steady": (history() + make_noon_deltas(), NORMAL, NORMAL),
    "a little higher": (
        history() + make_noon_deltas(failed=2, revenue=1200),
        NORMAL,
        NORMAL,
    ),
    "many failures": (
        history() + make_noon_deltas(failed=12, revenue=800),
        FLAGGED,
        NORMAL,
    ),
    "much revenue": (history() + make_noon_deltas(revenue=5000), NORMAL, FLAGGED),
    "both": (history() + make_noon_deltas(failed=12, revenue=5000), FLAGGED, FLAGGED),
    "nothing completed": (
        history() + make_noon_deltas(failed=0, revenue=0),
        NORMAL,
        NORMAL,
    ),
    "four minutes of history": (
        history(4, orders=50) + make_noon_deltas(failed=12),
        ABSTAINS,
        ABSTAINS,
    ),
    "99 orders of history": (
        history(9, orders=11) + make_noon_deltas(failed=12),
        ABSTAINS,
        ABSTAINS,
    ),
    "nine orders": (
        history() + make_noon_deltas(orders=9, failed=9),
        ABSTAINS,
        ABSTAINS,
    ),
    "just enough of all": (
        history(5) + make_noon_deltas(orders=10, failed=10),
        FLAGGED,
        NORMAL,
    ),
    "history that starts an hour before": (
        history(5, until=NOON - 55 * ONE_MINUTE) + make_noon_deltas(),
        NORMAL,
        NORMAL,
    ),
    "history a minute too old": (
        history(5, until=NOON - 56 * ONE_MINUTE) + make_noon_deltas(),
        ABSTAINS,
        ABSTAINS,
    ),
    "later and older rows": (
        history() + OUT_OF_BASELINE_DELTAS + make_noon_deltas(failed=12, revenue=5000),
        FLAGGED,
        FLAGGED,
    ),
    "no revenue before": (
        history(revenues=[0]) + make_noon_deltas(revenue=5000),
        NORMAL,
        ABSTAINS,
    ),
    "on the factor": (history() + make_noon_deltas(revenue=1500), NORMAL, NORMAL),
    "on the factor, in paise": (
        history(7, revenues=["1000.30"]) + make_noon_deltas(revenue="1500.45"),
        NORMAL,
        NORMAL,
    ),
    "a paisa above the factor": (
        history(7, revenues=["1000.30"]) + make_noon_deltas(revenue="1500.46"),
        NORMAL,
        FLAGGED,
    ),
    "on three deviations": (
        history(revenues=["0.10", "700.70"]) + make_noon_deltas(revenue="1401.30"),
        NORMAL,
        NORMAL,
    ),
    "a paisa above them": (
        history(revenues=["0.10", "700.70"]) + make_noon_deltas(revenue="1401.31"),
        NORMAL,
        FLAGGED,
    ),
    "the largest amounts": (
        history(revenues=[10**20, 10**21]) + make_noon_deltas(revenue=10**22 - 1),
        NORMAL,
        FLAGGED,
    ),
}


@pytest.fixture(scope="module")
def noon_verdicts(spark):
    rows = [
        {**row, "dimension_value": name}
        for name, (series, *_) in SCENARIOS.items()
        for row in series
    ]
    checks_df = check_minutes(make_dataframe(spark, MINUTE_DELTAS, rows), SERIES_KEY)
    return values(
        checks_df.filter(checks_df.window_start == NOON),
        "dimension_value",
        "detector",
        "status",
        "threshold",
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_spike_rules_return_expected_statuses(noon_verdicts, name):
    actual = [
        (status, threshold is None)
        for series, _, status, threshold in noon_verdicts
        if series == name
    ]
    assert actual == [(status, status == ABSTAINS) for status in SCENARIOS[name][1:]]


def test_detects_all_clear_spikes_in_noisy_traffic_without_false_positives(spark):
    rng, cases, history_rows = Random(8), [], []

    def make_random_delta(scenario, minute, failure_range, revenue_range):
        return {
            **make_delta(
                minute,
                50,
                0,
                rng.randrange(*revenue_range),
                rng.randrange(*failure_range),
            ),
            "scenario_id": scenario,
        }

    normal_failures = (0, 6)
    normal_revenues = (900, 1300)
    for scenario, (outage, surge) in enumerate(
        list(product([False, True], repeat=2)) * 50
    ):
        case = make_random_delta(
            scenario,
            NOON,
            (22, 40) if outage else normal_failures,
            (3000, 6000) if surge else normal_revenues,
        )
        cases.append({**case, "failure_label": outage, "revenue_label": surge})
        history_rows += [
            make_random_delta(
                scenario, NOON - lag * ONE_MINUTE, normal_failures, normal_revenues
            )
            for lag in range(1, 16)
        ]
    scores_df = score_rules(
        make_dataframe(spark, SCENARIO_CASES, cases),
        make_dataframe(spark, SCENARIO_HISTORY, history_rows),
    )
    assert (
        values(scores_df, "tp", "fp", "fn", "tn", "abstained", "precision", "recall")
        == [(100, 0, 0, 100, 0, 1, 1)] * 2
    )


def read_stored_checks(store):
    return records(store.snapshot().read(CHECKS).orderBy("window_start", "detector"))


def test_detector_pass_is_idempotent_and_late_data_clears_flags(store):
    now = NOON + 4 * ONE_MINUTE
    too_recent_delta = make_delta(now - ONE_MINUTE, 20, 8, 5000, 12)
    append(
        store,
        MINUTE_DELTAS,
        [*history(), *make_noon_deltas(failed=12, revenue=5000), too_recent_delta],
    )
    assert run_detector_pass(store, now) == {"checks": 22, "flagged": 2}
    initial_checks = read_stored_checks(store)
    assert all(check["explanation"] for check in initial_checks)
    run_detector_pass(store, now)
    assert read_stored_checks(store) == initial_checks

    append(
        store,
        MINUTE_DELTAS,
        [*history(revenues=[4000]), *make_noon_deltas(orders=180, failed=0, revenue=0)],
    )
    assert run_detector_pass(store, now + 30 * ONE_SECOND) == {
        "checks": 22,
        "flagged": 0,
    }
    previously_flagged = [
        check for check in read_stored_checks(store) if check["first_flagged_at"]
    ]
    assert [
        (check["window_start"], check["status"], check["first_flagged_at"])
        for check in previously_flagged
    ] == [(NOON, NORMAL, now)] * 2


def test_checks_outside_lookback_window_are_not_rewritten(store):
    append(store, MINUTE_DELTAS, history())
    run_detector_pass(store, NOON + ONE_HOUR)
    folders_before = store.snapshot().folders(CHECKS)
    append(store, MINUTE_DELTAS, history())
    assert run_detector_pass(store, NOON + 3 * ONE_DAY) == {"checks": 0, "flagged": 0}
    assert store.snapshot().folders(CHECKS) == folders_before
    heartbeat = values(
        store.snapshot().read(HEARTBEAT), "last_successful_run", "detector_version"
    )
    assert heartbeat == [(NOON + 3 * ONE_DAY, "statistical-v1")]


def test_failed_pass_leaves_checks_and_heartbeat_unchanged(spark, store):
    append(store, MINUTE_DELTAS, history())
    snapshot_before = store.snapshot()
    with pytest.raises(InjectedCommitError):
        run_detector_pass(FailingCommitStore(spark, str(store.root)), NOON + ONE_HOUR)
    assert store.snapshot() == snapshot_before


def compute_checks_sequentially(minutes_df):
    """Yield reference checks for each series minute by minute, excluding flagged minutes from the baseline."""
    sorted_rows = records(minutes_df.orderBy(*SERIES_KEY, "window_start"))
    for series, rows in groupby(
        sorted_rows, lambda row: (row["dimension"], row["dimension_value"])
    ):
        baselines = {detector: [] for detector in DETECTORS}
        for row in rows:
            for detector in DETECTORS:
                baseline = [
                    prior
                    for prior in baselines[detector]
                    if prior["window_start"] >= row["window_start"] - ONE_HOUR
                ]
                status = get_expected_status(detector, row, baseline)
                baselines[detector] = (
                    baseline if status == FLAGGED else [*baseline, row]
                )
                baseline_orders = sum(prior["order_count"] for prior in baseline)
                yield *series, row["window_start"], detector, status, len(
                    baseline
                ), baseline_orders


def collect_check_values(checks_df):
    return values(
        checks_df,
        *SERIES_KEY,
        "window_start",
        "detector",
        "status",
        "baseline_windows",
        "baseline_orders",
    )


@pytest.mark.parametrize("dataset", ["shop_dir", "awkward_dir", "empty_dir"])
def test_incident_free_baselines_match_sequential_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    minutes_df = get_current_minutes(
        filter_by_dimension(
            read_table(spark, data_dir, MINUTE_DELTAS), "all", "category"
        )
    )
    assert collect_check_values(incident_free_baseline(spark, data_dir)) == sorted(
        compute_checks_sequentially(minutes_df)
    )


@pytest.mark.parametrize("arrow_batch_rows", [10_000, 7])
def test_cascading_flags_propagate_across_blocks(spark, arrow_batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_batch_rows)
    rng = Random(3)
    rows = []
    for offset in range(420):
        level = offset // 40
        failed = min(100, rng.randrange(6) + 18 * (level % 6))
        rows.append(
            make_delta(
                NOON + offset * ONE_MINUTE,
                100,
                0,
                3**level * rng.randrange(900, 1100),
                failed,
            )
        )
    minutes_df = make_dataframe(session, MINUTE_DELTAS, rows)
    expected = sorted(compute_checks_sequentially(minutes_df))
    assert (
        collect_check_values(
            check_without_incidents(minutes_df, block_minutes=100, warm_up_minutes=60)
        )
        == expected
    )
    assert collect_check_values(check_minutes(minutes_df, SERIES_KEY)) != expected
