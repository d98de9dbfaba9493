"""Check that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from tests.builders import NOON, message, order, records, write_tables
from tests.comparison import query_duckdb
from tillbook.plans.audit.latency import approx_latency_percentiles
from tillbook.plans.messages.deliveries import approx_top_products
from tillbook.plans.orders.estimates import (
    approx_distinct_customers,
    approx_order_value_quantiles,
)
from tillbook.sources.tables import MESSAGES
from tillbook.sqltext import render_statement


@pytest.fixture(params=["large_shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in query_duckdb(data_dir, sql).to_pylist()]


def assert_within_half_a_percent_of_rank(row, unit, sorted_values):
    size = len(sorted_values)
    for percentile in (50, 95, 99):
        min_rank = math.floor((percentile - 0.5) * size / 100)
        max_rank = math.ceil((percentile + 0.5) * size / 100)
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= row[f"p{percentile}_{unit}"]
            <= sorted_values[min(max_rank, size) - 1]
        )
    assert row[f"p50_{unit}"] <= row[f"p95_{unit}"] <= row[f"p99_{unit}"]


def test_order_value_quantiles(spark, data_dir):
    sql = "SELECT category, list_sort(list(total_amount)) FROM ledger_events WHERE status = 'completed' GROUP BY 1"
    amounts = dict(query_exact_rows(data_dir, sql))
    rows = records(approx_order_value_quantiles(spark, data_dir))
    assert sorted(row["category"] for row in rows) == sorted(amounts)
    for row in rows:
        assert row["completed_order_count"] == len(amounts[row["category"]])
        assert_within_half_a_percent_of_rank(row, "amount", amounts[row["category"]])


def test_latency_percentiles(spark, data_dir):
    observed_sql = (
        f"SELECT * FROM ({render_statement('sent_events')}) WHERE latency IS NOT NULL"
    )
    latencies = dict(
        query_exact_rows(
            data_dir,
            f"SELECT sent_at::DATE, list_sort(list(latency)) FROM ({observed_sql}) GROUP BY 1",
        )
    )
    rows = records(approx_latency_percentiles(spark, data_dir))
    assert sorted(row["sent_date"] for row in rows) == sorted(latencies)
    for row in rows:
        sorted_latencies = latencies[row["sent_date"]]
        assert (row["event_count"], row["max_seconds"]) == (
            len(sorted_latencies),
            sorted_latencies[-1],
        )
        assert_within_half_a_percent_of_rank(row, "seconds", sorted_latencies)


def test_distinct_customers(spark, data_dir):
    sql = """
        SELECT event_timestamp::DATE, category, list(customer_id) FROM landed_orders
        WHERE customer_id IS NOT NULL AND category IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
    """
    customers_by_key = {
        (day, category): customers
        for day, category, customers in query_exact_rows(data_dir, sql)
    }
    rows = records(approx_distinct_customers(spark, data_dir))
    assert sorted((row["order_date"], row["category"]) for row in rows) == sorted(
        customers_by_key
    )
    for row in rows:
        day_customers = customers_by_key[row["order_date"], row["category"]]
        week_customers = {
            customer
            for (day, category), customers in customers_by_key.items()
            if category == row["category"] and 0 <= (row["order_date"] - day).days < 7
            for customer in customers
        }
        assert row["order_count"] == len(day_customers)
        assert row["day_customers"] == pytest.approx(
            len(set(day_customers)), rel=0.05, abs=2
        )
        assert row["week_customers"] == pytest.approx(
            len(week_customers), rel=0.05, abs=2
        )


def assert_dominant_products(spark, data_dir):
    counts = Counter(
        query_exact_rows(
            data_dir,
            f"SELECT received_at::DATE, product FROM ({render_statement('valid_messages')})",
        )
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    estimates = {
        (row["received_date"], row["product"]): row
        for row in records(approx_top_products(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * daily_totals[key[0]]
    } <= set(estimates)
    for (day, product), row in estimates.items():
        assert row["day_messages"] == daily_totals[day]
        assert counts[day, product] >= 0.005 * daily_totals[day]
        assert (
            abs(row["estimated_messages"] - counts[day, product])
            <= 0.005 * daily_totals[day]
        )


def test_top_products(spark, data_dir):
    assert_dominant_products(spark, data_dir)


def test_top_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    products = [f"rare {i}" for i in range(10_000)] + [
        f"common {i}" for i in range(50)
    ] * 200
    message_rows = [
        message(i, order(i, product=product), NOON)
        for i, product in enumerate(products)
    ]
    assert_dominant_products(spark, write_tables(tmp_path, {MESSAGES: message_rows}))
