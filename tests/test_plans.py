"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from tests.builders import ONE_MINUTE, NOON, make_delta, make_dataframe
from tillbook.operators import joins
from tillbook.operators.identity import (
    CONTENT_COLUMNS,
    accepted_versions,
    find_conflicting_deliveries,
)
from tillbook.operators.periods import aggregate_over_periods
from tillbook.plans.audit.arrival import missing_events
from tillbook.plans.detection.checks import (
    payment_failure_checks,
    seasonal_revenue_checks,
    spike_checks,
    trailing_baselines,
)
from tillbook.plans.detection.evaluation import (
    detector_threshold_sweep,
    with_scenario_baseline,
)
from tillbook.plans.detection.investigation import (
    alert_incidents,
    late_data_verdict_changes,
    spike_contributors,
)
from tillbook.plans.detection.verdicts import detector_version_comparison
from tillbook.plans.ledger.backlog import late_minute_revisions, payload_conflicts
from tillbook.plans.messages.deliveries import duplicate_deliveries
from tillbook.plans.messages.progress import consumer_lag
from tillbook.plans.messages.senders import (
    payload_field_profile,
    rejected_event_followup,
)
from tillbook.plans.messages.validation import reject_reason_counts
from tillbook.plans.minutes.gaps import ingest_stalls, traffic_gaps
from tillbook.plans.models.forecast import (
    revenue_forecast_accuracy,
    revenue_seasonal_forecast,
)
from tillbook.plans.orders.lifecycle import order_settlement_by_day
from tillbook.plans.orders.metrics import top_products_per_category
from tillbook.plans.reads.bulk import period_summaries_bulk
from tillbook.plans.reads.dashboard import dashboard_snapshot
from tillbook.plans.reads.metrics import (
    minute_windows_page,
    product_breakdown_page,
    read_product_minute_series,
)
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.tables import LEDGER, MINUTE_DELTAS, SCENARIO_CASES


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        alert_incidents,
        dashboard_snapshot,
        detector_threshold_sweep,
        detector_version_comparison,
        ingest_stalls,
        late_data_verdict_changes,
        order_settlement_by_day,
        payment_failure_checks,
        period_summaries_bulk,
        revenue_forecast_accuracy,
        revenue_seasonal_forecast,
        seasonal_revenue_checks,
        spike_checks,
        spike_contributors,
        traffic_gaps,
        trailing_baselines,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    large, shop_dir, plan, query
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python", plan(query(large, shop_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        consumer_lag,
        duplicate_deliveries,
        late_minute_revisions,
        payload_conflicts,
        payload_field_profile,
        reject_reason_counts,
        rejected_event_followup,
    ],
)
def test_payload_is_parsed_once_with_pruned_schema(large, shop_dir, plan, query):
    physical_plan = plan(query(large, shop_dir))
    assert physical_plan.count("from_json(") == 1
    assert "StructField(customer_name" not in physical_plan


@pytest.mark.parametrize(
    "query", [dashboard_snapshot, spike_contributors, top_products_per_category]
)
def test_top_n_limit_is_applied_before_shuffle(large, shop_dir, plan, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan(query(large, shop_dir)))


@pytest.mark.parametrize("query", [minute_windows_page, product_breakdown_page])
def test_pagination_avoids_global_sort(large, shop_dir, plan, query):
    physical_plan = plan(query(large, shop_dir))
    assert "TakeOrderedAndProject" in physical_plan
    assert "rangepartitioning" not in physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(large, shop_dir, plan):
    physical_plan = plan(read_product_minute_series(large, shop_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", physical_plan
    ).groups()
    for expected_filter in (
        "EqualTo(dimension,",
        "EqualTo(dimension_value,",
        "OrEqual(window_start",
        "LessThan(window_start",
    ):
        assert expected_filter in pushed_filters
    assert "batch_id" not in read_schema


def test_batch_is_broadcast_only_within_key_limit(large, plan):
    stored_df = large.range(100)
    batch_df = large.range(10)
    assert "Broadcast" in plan(
        joins.prefilter_by_batch_keys(
            stored_df, batch_df, "id", joins.MAX_BROADCAST_KEYS
        )
    )
    assert "Broadcast" not in plan(
        joins.prefilter_by_batch_keys(
            stored_df, batch_df, "id", joins.MAX_BROADCAST_KEYS + 1
        )
    )


def test_salted_join_distributes_hot_key_across_partitions(large):
    skewed_df = large.range(4000).withColumn("key", col("id") % 1)
    joined_df = joins.salted_join(
        skewed_df, large.range(1).toDF("key"), ["key"], spread_by="id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1500


@pytest.mark.parametrize("disputed_ids", [1, joins.MAX_BROADCAST_KEYS + 1])
def test_conflicts_for_hot_event_id_are_distributed_across_partitions(
    large, disputed_ids
):
    row_id = col("id")
    orders_df = large.range(30_000, numPartitions=8).withColumns(
        {
            "message_id": row_id,
            "received_at": lit(NOON),
            "event_id": when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string")),
            **{name: row_id.cast(LEDGER.fields[name]) for name in CONTENT_COLUMNS},
        }
    )
    conflicts_df = find_conflicting_deliveries(
        orders_df, accepted_versions(orders_df, LEDGER.empty(large)), disputed_ids
    )
    partition_sizes = [
        row["count"]
        for row in conflicts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_999
    assert max(partition_sizes) < 4_000


def test_period_aggregation_uses_skew_join_for_hot_period(large, plan):
    periods_df = large.range(20_000, numPartitions=8).withColumns(
        {"start": lit(NOON), "end": lit(NOON + ONE_MINUTE)}
    )
    totals_df = aggregate_over_periods(
        periods_df,
        make_dataframe(large, MINUTE_DELTAS, [make_delta(NOON, 3, 0, 0, 0)]),
        "start",
        "end",
    )
    assert {row.order_count for row in totals_df.collect()} == {3}
    assert "skew=true" in plan(totals_df)


def test_missing_events_uses_skew_join_in_both_lookups_for_hot_event_id(large, plan):
    send_columns = {
        "event_id": lit("hot"),
        "sent_at": lit(NOON),
        "status": lit("failed"),
        "total_amount": lit(0),
    }
    sends_df = checkpoint_dataframe(
        large.range(20_000, numPartitions=8).toDF("run_id").withColumns(send_columns)
    )
    ledger_df, raw_orders_df = (
        make_dataframe(large, LEDGER, [{"event_id": "hot"}]) for _ in range(2)
    )
    missing_df = missing_events(sends_df, ledger_df, raw_orders_df)
    assert missing_df.collect() == []
    assert plan(missing_df).count("skew=true") == 2


def test_scenario_baseline_uses_skew_join_for_skewed_history(large, plan):
    totals = {
        name: col("id")
        for name in ("order_count", "failed_order_count", "completed_revenue")
    }
    just_before_noon = timestamp_micros(unix_micros(lit(NOON)) - col("id") - 1)
    history_df = large.range(20_000, numPartitions=8).withColumns(
        {"window_start": just_before_noon, **totals}
    )
    cases_df = make_dataframe(
        large, SCENARIO_CASES, [{**make_delta(NOON, 1, 0, 0, 0), "scenario_id": 1}]
    )
    baseline_df = with_scenario_baseline(
        cases_df, checkpoint_dataframe(history_df.withColumn("scenario_id", lit(1)))
    )
    assert [row.baseline_windows for row in baseline_df.collect()] == [20_000]
    assert "skew=true" in plan(baseline_df)
