"""Tests against hand-computed results, with rows on each side of every boundary."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    make_delta,
    event,
    event_id,
    message,
    order,
    values,
    write_tables,
)
from tillbook.plans.audit.arrival import raw_ledger_audit
from tillbook.plans.detection.checks import (
    payment_failure_checks,
    seasonal_revenue_checks,
)
from tillbook.plans.detection.investigation import (
    late_data_verdict_changes,
    spike_contributors,
)
from tillbook.plans.messages.deliveries import event_lateness_profile
from tillbook.plans.messages.progress import consumer_lag
from tillbook.plans.minutes.gaps import ingest_stalls
from tillbook.plans.orders.lifecycle import order_latest_status, order_settlement_by_day
from tillbook.plans.reads.dashboard import freshness_status, revenue_chart_bins
from tillbook.sources.tables import (
    CHECKS,
    HEARTBEAT,
    LEDGER,
    MESSAGES,
    MINUTE_DELTAS,
    RAW_ORDERS,
)
from tillbook.streaming.drills import detector_outage_retry

ONE_MICROSECOND = timedelta(microseconds=1)
NAIVE_NOON = datetime(2026, 3, 15, 12)
TEST_DATE = date(2026, 3, 15)

# Five minutes, each with 20 orders and 1,000 in revenue: the minimum baseline needed to evaluate the noon window.
STEADY_BASELINE = [
    make_delta(NOON - minutes_ago * ONE_MINUTE, 20, 20, 1000, 0)
    for minutes_ago in range(1, 6)
]


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_query(query, tables):
        result_df = query(spark, write_tables(tmp_path, tables))
        return values(result_df, *result_df.columns)

    return run_query


def make_product_delta(product, window_start, revenue, **overrides):
    return make_delta(
        window_start,
        1,
        1,
        revenue,
        0,
        dimension="product",
        dimension_value=product,
        **overrides
    )


def test_spike_contributors(rows_of):
    noon_revenues = {
        "b": 300,
        "a": 300,
        "B": 300,
        "usual": 500,
        "level": 100,
        "old": 50,
        "sixth": 49,
    }
    product_deltas = [
        make_product_delta(product, NOON, revenue)
        for product, revenue in noon_revenues.items()
    ]
    product_deltas += [
        make_product_delta("usual", NOON - ONE_HOUR, 1500),
        make_product_delta("level", NOON - ONE_MINUTE, 500),
    ]
    product_deltas += [make_product_delta("old", NOON - ONE_HOUR - ONE_MINUTE, 9000)]
    actual = rows_of(
        spike_contributors,
        {
            MINUTE_DELTAS: [
                *STEADY_BASELINE,
                make_delta(NOON, 10, 10, 1599, 0),
                *product_deltas,
            ]
        },
    )
    expected_ranking = [
        (1, "B", 300, 0),
        (2, "a", 300, 0),
        (3, "b", 300, 0),
        (4, "usual", 500, 300),
        (5, "old", 50, 0),
    ]
    assert actual == [(NOON, "revenue_spike", *row) for row in expected_ranking]


def test_late_data_verdict_changes(rows_of):
    on_time_delta = make_delta(NOON, 10, 10, 1500, 0, updated_at=NOON + 3 * ONE_MINUTE)
    late_delta = make_delta(
        NOON, 1, 1, "0.01", 0, updated_at=NOON + 3 * ONE_MINUTE + ONE_MICROSECOND
    )
    late_only_delta = make_delta(
        NOON + ONE_DAY, 4, 0, 0, 1, updated_at=NOON + 2 * ONE_DAY
    )
    assert rows_of(
        late_data_verdict_changes,
        {MINUTE_DELTAS: [*STEADY_BASELINE, on_time_delta, late_delta, late_only_delta]},
    ) == [
        (NOON, "revenue_spike", "normal", "flagged", 10, 11, 1500, 1500.01),
        (
            NOON + ONE_DAY,
            "failure_rate_spike",
            "unchecked",
            "insufficient_data",
            0,
            4,
            None,
            0.25,
        ),
        (
            NOON + ONE_DAY,
            "revenue_spike",
            "unchecked",
            "insufficient_data",
            0,
            4,
            None,
            0,
        ),
    ]


def test_seasonal_revenue_checks(rows_of):
    daily_revenues = [
        (0, 100),
        (1, 100),
        (2, 100),
        (3, 100),
        (4, 100),
        (7, 150),
        (8, "170.01"),
        (10, 999),
    ]
    deltas = [
        make_delta(NOON + day * ONE_DAY + 59 * ONE_MINUTE, 20, 20, revenue, 0)
        for day, revenue in daily_revenues
    ]
    actual = rows_of(
        seasonal_revenue_checks,
        {
            MINUTE_DELTAS: [
                *deltas,
                make_delta(NOON + 6 * ONE_DAY + ONE_HOUR, 20, 20, 5, 0),
            ]
        },
    )
    assert [(row[0], *row[4:]) for row in actual[4:]] == [
        (NOON + 4 * ONE_DAY, 4, None, None, "insufficient_data"),
        (NOON + 6 * ONE_DAY + ONE_HOUR, 0, None, None, "insufficient_data"),
        (NOON + 7 * ONE_DAY, 5, 100, 150, "normal"),
        (NOON + 8 * ONE_DAY, 5, 110, 170, "flagged"),
        (NOON + 10 * ONE_DAY, 4, None, None, "insufficient_data"),
    ]


def test_consumer_lag(rows_of):
    ingested_order = order(1, event_id=event_id(1).upper())
    new_order = order(2)
    message_specs = [
        (0, ingested_order, 0),
        (3, order(3, quantity=0), 1),
        (6, new_order, 9),
        (12, new_order, 5),
        (1, ingested_order, 0),
        (7, None, 0),
    ]
    message_rows = [
        message(message_id, payload, NOON + second * ONE_SECOND)
        for message_id, payload, second in message_specs
    ]
    actual = rows_of(consumer_lag, {MESSAGES: message_rows, LEDGER: [event(1)]})
    assert actual == [
        (0, 4, 0, 25, 2, 12, NOON + 5 * ONE_SECOND),
        (1, 2, 2, 15, 0, 15, None),
    ]


def test_event_lateness_profile(rows_of):
    delays = [
        30 * ONE_SECOND - ONE_MICROSECOND,
        30 * ONE_SECOND,
        ONE_MINUTE,
        2 * ONE_MINUTE,
        3 * ONE_MINUTE,
        3 * ONE_MINUTE + ONE_MICROSECOND,
        ONE_DAY,
        ONE_DAY + ONE_MICROSECOND,
    ]
    message_rows = [
        message(i, order(i), NOON + delay) for i, delay in enumerate(delays)
    ]
    assert rows_of(
        event_lateness_profile,
        {MESSAGES: [*message_rows, message(99, order(1), NOON + 9 * ONE_DAY)]},
    ) == [
        (TEST_DATE, "beyond_horizon", 1, 200, 86370.000001, 0.125),
        (TEST_DATE, "early", 1, 200, -0.000001, 0.125),
        (TEST_DATE, "on_time", 4, 800, 150, 0.5),
        (TEST_DATE, "revisable", 2, 400, 86370, 0.25),
    ]


def test_revenue_chart_bins(rows_of):
    revenues = {1: 1000, 0: 1, -4: 2, -5: 4, -59: 8, -60: 16, -1439: 32, -1440: 2000}
    deltas = [
        make_delta(NOON + minutes * ONE_MINUTE, 1, 1, revenue, 0)
        for minutes, revenue in revenues.items()
    ]
    actual = rows_of(
        revenue_chart_bins,
        {MINUTE_DELTAS: [*deltas, make_product_delta("Kettle", NOON, 500)]},
    )
    assert len(actual) == 228
    assert [
        (hours, index, (start - NOON) / ONE_MINUTE, revenue)
        for hours, index, start, revenue in actual
        if revenue
    ] == [
        *[(1, 0, -59, 8), (1, 54, -5, 4), (1, 55, -4, 2), (1, 59, 0, 1)],
        *[(6, 59, -64, 16), (6, 60, -59, 8), (6, 70, -9, 4), (6, 71, -4, 3)],
        *[(24, 0, -1439, 32), (24, 91, -74, 16), (24, 92, -59, 8), (24, 95, -14, 7)],
    ]


def test_freshness_status(rows_of):
    stale_cutoff = NOON - 120 * ONE_SECOND
    updates = [
        ("ahead", NOON, NOON + ONE_SECOND),
        ("gone", NOON - ONE_DAY, NOON),
        ("next", NOON + ONE_MINUTE, NOON),
    ]
    updates += [
        ("on", NOON - ONE_DAY + ONE_MINUTE, stale_cutoff),
        ("on", NOON - ONE_HOUR, NOON - ONE_HOUR),
    ]
    updates += [("over", NOON - ONE_HOUR, stale_cutoff - ONE_MICROSECOND)]
    deltas = [
        make_product_delta(product, window_start, 1, updated_at=updated_at)
        for product, window_start, updated_at in updates
    ]
    assert [row[1:] for row in rows_of(freshness_status, {MINUTE_DELTAS: deltas})] == [
        ("ahead", NOON + ONE_SECOND, -1, "fresh"),
        ("gone", None, None, "none"),
        ("next", None, None, "none"),
        ("on", stale_cutoff, 120, "fresh"),
        ("over", stale_cutoff - ONE_MICROSECOND, 120.000001, "stale"),
    ]


def test_raw_ledger_audit(rows_of):
    raw_orders = [
        event(1, NAIVE_NOON),
        event(2, NAIVE_NOON + ONE_MICROSECOND),
        event(3, None),
        event(7, NAIVE_NOON),
    ]
    raw_orders += [
        event(4, NAIVE_NOON - ONE_HOUR, product="kettle"),
        event(5, NAIVE_NOON, total_amount=None),
    ]
    assert rows_of(
        raw_ledger_audit,
        {RAW_ORDERS: raw_orders, LEDGER: [event(i, NOON) for i in range(1, 7)]},
    ) == [
        (event_id(2), "time", 200, 200, 0.000001),
        (event_id(3), "time", 200, 200, None),
        (event_id(4), "content", 200, 200, -3600),
        (event_id(5), "content", None, 200, 0),
        (event_id(6), "ledger_only", None, 200, None),
        (event_id(7), "raw_only", 200, None, None),
    ]


def make_order_snapshots():
    midnight = NAIVE_NOON + 12 * ONE_HOUR
    snapshots = [
        ("retried", "failed", midnight - ONE_MICROSECOND),
        ("retried", "completed", midnight),
        ("retried", "failed", None),
    ]
    snapshots += [
        ("twice", "completed", NAIVE_NOON),
        ("twice", "completed", NAIVE_NOON),
        ("open", "pending", NAIVE_NOON),
    ]
    snapshots += [
        ("tied", "completed", NAIVE_NOON),
        ("tied", None, NAIVE_NOON),
        (None, "failed", NAIVE_NOON),
    ]
    return [
        event(i, event_time, order_id=order_id, status=status)
        for i, (order_id, status, event_time) in enumerate(snapshots)
    ]


def test_order_latest_status(rows_of):
    assert rows_of(order_latest_status, {RAW_ORDERS: make_order_snapshots()}) == [
        ("open", 1, 0, "pending", event_id(5), "pending", 200, NAIVE_NOON),
        (
            "retried",
            2,
            1,
            "failed",
            event_id(1),
            "completed",
            200,
            NAIVE_NOON + 12 * ONE_HOUR,
        ),
        ("tied", 2, 0, "completed", event_id(7), None, 200, NAIVE_NOON),
        ("twice", 2, 0, "completed", event_id(4), "completed", 200, NAIVE_NOON),
    ]


def test_order_settlement_by_day(rows_of):
    actual = rows_of(order_settlement_by_day, {RAW_ORDERS: make_order_snapshots()})
    assert actual == [
        (TEST_DATE, 3, 1, 0, 0, 1, 200, 400),
        (TEST_DATE + ONE_DAY, 1, 1, 1, 0, 0, 200, 0),
    ]


def test_ingest_stalls(rows_of):
    """Commits occur in minutes 0, 3, 5 and 20. Only the first gap is both long enough and has overdue orders."""
    event_and_commit_minutes = [(0, 0), (1, 3), (2, 3), (4, 5), (19, 20)]
    deltas = [
        make_delta(
            NOON + event_minute * ONE_MINUTE,
            7,
            1,
            50,
            0,
            updated_at=NOON + commit_minute * ONE_MINUTE + 59 * ONE_SECOND,
        )
        for event_minute, commit_minute in event_and_commit_minutes
    ]
    assert rows_of(ingest_stalls, {MINUTE_DELTAS: deltas}) == [
        (NOON + ONE_MINUTE, NOON + 3 * ONE_MINUTE, 2, 7, 50)
    ]


def test_payment_failure_checks(rows_of):
    counts_by_method = {"card": (2, 8), "cash": (1, 9), "thin": (9, 0)}
    order_specs = [
        (method, minutes_ago, "completed")
        for method in counts_by_method
        for minutes_ago in range(1, 6)
    ] * 20 + [("thin", 0, "lost")]
    for method, (failed, completed) in counts_by_method.items():
        order_specs += [(method, 0, "failed")] * failed + [
            (method, 0, "completed")
        ] * completed
    raw_orders = [
        event(
            i,
            NAIVE_NOON - minutes_ago * ONE_MINUTE,
            payment_method=method,
            status=status,
        )
        for i, (method, minutes_ago, status) in enumerate(order_specs)
    ]
    expected_stats = (pytest.approx(1 / 102), pytest.approx(1 / 102 + 0.15), 5, 100, 10)
    actual = rows_of(payment_failure_checks, {RAW_ORDERS: raw_orders})
    assert actual == [
        (NOON, "card", "flagged", 0.2, *expected_stats),
        (NOON, "cash", "normal", 0.1, *expected_stats),
    ]


def test_detector_outage_retry(rows_of):
    """The 11:54 spike is due for evaluation at 11:57, during the outage, and is flagged by the first pass after recovery."""
    history = [
        make_delta(NOON - minutes_ago * ONE_MINUTE, 20, 20, 1000, 0)
        for minutes_ago in range(8, 13)
    ]
    tables = {
        MINUTE_DELTAS: [*history, make_delta(NOON - 6 * ONE_MINUTE, 10, 10, 9000, 0)],
        CHECKS: [],
        HEARTBEAT: [],
    }
    actual = rows_of(detector_outage_retry, tables)
    assert [row[0] for row in actual] == [
        NOON - 30 * passes_ago * ONE_SECOND for passes_ago in range(10, -1, -1)
    ]
    assert [(row[1], (row[0] - row[2]) / ONE_SECOND, *row[3:8]) for row in actual] == [
        *[(True, 0, False, 10, 10, 0, 0)] * 3,
        *[
            (False, heartbeat_age, heartbeat_age == 120, 10, 10, 0, 0)
            for heartbeat_age in (30, 60, 90, 120)
        ],
        *[(True, 0, False, 12, 10, 1, new_flags) for new_flags in (1, 0, 0, 0)],
    ]
