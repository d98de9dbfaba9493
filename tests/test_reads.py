from datetime import datetime, timezone

import pytest

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    make_delta,
    make_dataframe,
    records,
    values,
    write_tables,
)
from tillbook.plans.reads.anomalies import read_anomaly_page, read_detector_health
from tillbook.plans.reads.bulk import resolve_requests
from tillbook.plans.reads.dashboard import dashboard_snapshot
from tillbook.plans.reads.metrics import (
    paginate_breakdown,
    summary,
    paginate_minute_series,
)
from tillbook.plans.reads.parameters import BadRequest, Page, Period
from tillbook.sources.tables import MINUTE_DELTAS, READ_REQUESTS

# A synthetic product name that would inject SQL if values were ever interpolated into a query.
SQL_INJECTION = "A' OR 1=1 --"
TWO_MINUTES = Period(NOON, NOON + 2 * ONE_MINUTE)
ROWS = [
    make_delta(NOON, 4, 1, 100, 1),
    make_delta(NOON + ONE_MINUTE, 2, 2, 600, 0),
    make_delta(NOON + 2 * ONE_MINUTE, 1, 1, 999, 0),
    make_delta(NOON, 4, 1, 100, 1, dimension="product", dimension_value="A"),
    make_delta(
        NOON + ONE_MINUTE, 1, 1, 200, 0, dimension="product", dimension_value="A"
    ),
    make_delta(
        NOON + ONE_MINUTE,
        1,
        1,
        400,
        0,
        dimension="product",
        dimension_value=SQL_INJECTION,
    ),
    make_delta(NOON, 4, 1, 100, 1, dimension="category", dimension_value="A"),
]


@pytest.fixture(scope="module")
def deltas(spark):
    return make_dataframe(spark, MINUTE_DELTAS, ROWS)


def test_summary_is_weighted_and_excludes_period_end(deltas):
    [row] = records(summary(deltas, TWO_MINUTES))
    assert list(row.values()) == [
        NOON,
        NOON + 2 * ONE_MINUTE,
        "INR",
        6,
        3,
        700,
        1,
        700 / 3,
        1 / 6,
        NOON + 2 * ONE_MINUTE,
    ]


def test_empty_period_returns_zero_totals_and_empty_pages(deltas):
    empty_period = Period(NOON - ONE_DAY, NOON)
    assert list(records(summary(deltas, empty_period))[0].values())[3:] == [
        0,
        0,
        0,
        0,
        None,
        None,
        None,
    ]
    assert paginate_minute_series(deltas, empty_period).isEmpty()
    assert paginate_breakdown(deltas, empty_period).isEmpty()


def test_minute_series_paginates_newest_first(deltas):
    pages = [
        paginate_minute_series(deltas, TWO_MINUTES, "product", "A", Page(1, offset))
        for offset in range(3)
    ]
    assert [
        values(page, "window_start", "row_position", "has_more") for page in pages
    ] == [
        [(NOON + ONE_MINUTE, 1, True)],
        [(NOON, 2, False)],
        [],
    ]


def test_dimension_value_is_matched_literally(deltas):
    assert values(
        paginate_minute_series(deltas, TWO_MINUTES, "product", SQL_INJECTION),
        "completed_revenue",
    ) == [400]
    assert paginate_minute_series(deltas, TWO_MINUTES, "product", "%").isEmpty()


def test_breakdown_ranks_across_pages(deltas):
    second_page_df = paginate_breakdown(deltas, TWO_MINUTES, "product", Page(5, 1))
    ranking = values(
        second_page_df,
        "dimension_value",
        "revenue_rank",
        "average_order_value",
        "has_more",
    )
    assert ranking == [("A", 2, 150, False)]


def test_period_defaults_to_last_day_and_accepts_any_timezone():
    assert Period.resolve(now=NOON + 59 * ONE_SECOND) == Period(
        NOON + ONE_MINUTE - ONE_DAY, NOON + ONE_MINUTE
    )
    assert Period.resolve(end=NOON.astimezone(timezone(5.5 * ONE_HOUR))) == Period(
        NOON - ONE_DAY, NOON
    )
    assert len(Period(NOON - 31 * ONE_DAY, NOON).days) == 32
    assert Period(NOON, NOON + 12 * ONE_HOUR).days == {"2026-03-15"}


@pytest.mark.parametrize(
    ("problem", "read"),
    [
        ("bad_time", lambda _: Period.resolve(datetime(2026, 3, 15, 11), NOON)),
        ("bad_time", lambda _: Period.resolve(end=NOON + ONE_SECOND)),
        ("bad_range", lambda _: Period(NOON, NOON)),
        ("bad_range", lambda _: Period(NOON + ONE_MINUTE, NOON)),
        ("bad_range", lambda _: Period(NOON - 31 * ONE_DAY - ONE_MINUTE, NOON)),
        ("bad_page", lambda _: Page(limit=0)),
        ("bad_page", lambda _: Page(limit=501)),
        ("bad_page", lambda _: Page(offset=-1)),
        ("bad_page", lambda _: Page(offset=100_001)),
        (
            "bad_dimension",
            lambda deltas: paginate_minute_series(deltas, TWO_MINUTES, "city"),
        ),
        (
            "bad_dimension",
            lambda deltas: paginate_breakdown(deltas, TWO_MINUTES, "all"),
        ),
        (
            "bad_value",
            lambda deltas: paginate_minute_series(deltas, TWO_MINUTES, "all", ""),
        ),
        (
            "bad_value",
            lambda deltas: paginate_minute_series(
                deltas, TWO_MINUTES, "product", "x" * 201
            ),
        ),
    ],
)
def test_invalid_parameters_raise_bad_request(deltas, problem, read):
    with pytest.raises(BadRequest) as exc_info:
        read(deltas)
    assert exc_info.value.problem == problem


def test_logged_request_timestamp_requires_timezone_but_not_seconds(spark):
    end_texts = [
        "2026-03-15T17:30+05:30",
        "2026-03-15T12:00",
        "2026-03-15T12:00:00.0000001Z",
    ]
    rows = [
        {"request_id": i, "requested_at": NOON, "end_text": text}
        for i, text in enumerate(end_texts)
    ]
    resolved_df = resolve_requests(make_dataframe(spark, READ_REQUESTS, rows))
    assert values(resolved_df, "request_id", "problem", "period_start") == [
        (0, None, NOON - ONE_DAY),
        (1, "bad_time", None),
        (2, "bad_time", None),
    ]


def test_check_counts_cover_full_period_regardless_of_filter_and_page(spark, shop_dir):
    [health] = records(read_detector_health(spark, shop_dir))
    count_columns = ("checked_count", "insufficient_count", "flagged_count")
    for status in ("normal", "insufficient_data"):
        rows = values(
            read_anomaly_page(spark, shop_dir, status=status, page=Page(3, 2)),
            "status",
            *count_columns,
        )
        assert rows == [(status, *(health[name] for name in count_columns))] * 3
    last_page_df = read_anomaly_page(
        spark, shop_dir, status="all", page=Page(5, health["checked_count"] - 1)
    )
    assert values(last_page_df, "row_position", "has_more") == [
        (health["checked_count"], False)
    ]
    with pytest.raises(BadRequest):
        read_anomaly_page(spark, shop_dir, status="unknown")


def test_commerce_metrics_are_available_without_detector(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, {MINUTE_DELTAS: ROWS})
    snapshot_df = dashboard_snapshot(spark, data_dir)
    views = values(
        snapshot_df, "order_count", "top_products", "flagged_count", "detector_stale"
    )
    assert views == [(4, ["A"], 0, True)] * 3
    assert values(
        read_detector_health(spark, data_dir), "detector_state", "checked_count"
    ) == [("unavailable", 0)]
    assert read_anomaly_page(spark, data_dir).isEmpty()
    assert "detector is unavailable" in caplog.text
