"""Tests that compare the generic operators with plain Python reference implementations."""

import math
from fractions import Fraction
from itertools import groupby
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from tests.builders import ONE_MINUTE, make_delta, make_dataframe, records, utc, values
from tillbook.operators.periods import aggregate_over_periods
from tillbook.operators.quantiles import nearest_rank_percentiles
from tillbook.operators.ranking import with_global_rank
from tillbook.operators.runs import find_consecutive_runs, find_gaps
from tillbook.sources.tables import MINUTE_DELTAS, Table

EPOCH = utc("1970-01-01")
NUMBERS = Table("numbers", {"key": "int", "value": "bigint"})
PERIODS = Table("periods", {"start": "timestamp", "end": "timestamp"})


def minute(offset):
    return EPOCH + offset * ONE_MINUTE


def test_percentiles_are_exact_for_ties_outliers_and_tiny_groups(spark):
    rng = Random(1)
    groups = {
        0: [5],
        1: [7] * 40,
        2: [-(2**18), -1, 0, 2**18 - 1, 2**18],
        3: list(range(20)),
        4: [2**62, -(2**62)],
    }
    groups |= {
        key: [int(rng.gauss(0, 10 ** (key % 9))) for _ in range(rng.randrange(1, 400))]
        for key in range(5, 25)
    }
    rows = [
        {"key": key, "value": value}
        for key, group in groups.items()
        for value in [*group, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = nearest_rank_percentiles(
        make_dataframe(spark, NUMBERS, rows), ["key"], "value", percentiles
    )
    assert values(result_df, "key", *percentiles) == [
        (
            key,
            *(
                sorted(group)[math.ceil(Fraction(percent, 100) * len(group)) - 1]
                for percent in percentiles.values()
            ),
        )
        for key, group in groups.items()
    ]


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    rows = [
        {"key": key, "value": rng.choice([0, rng.randrange(50)])} for key in range(500)
    ]
    ranked_df = with_global_rank(
        make_dataframe(session, NUMBERS, rows), [desc("value"), asc("key")], "rank"
    )
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(rows, key=lambda row: (-row["value"], row["key"]))
    assert values(ranked_df, "rank", "key") == [
        (rank, row["key"]) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_period_aggregation_is_exact_for_any_length_and_alignment(spark):
    rng = Random(3)
    edges = [
        boundary + shift
        for boundary in (-4096, -256, -16, 0, 16, 32, 256, 512, 4096, 8192)
        for shift in (-1, 0, 1)
    ]
    bounds = {(start, end) for start in edges for end in edges if start < end}
    bounds |= {tuple(sorted(rng.sample(range(-5000, 9000), 2))) for _ in range(200)} | {
        (20_000, 20_001)
    }
    order_counts = {offset: rng.randrange(1, 10**6) for offset in range(-5000, 9000)}
    deltas_df = make_dataframe(
        spark,
        MINUTE_DELTAS,
        [
            make_delta(minute(offset), count, 0, 0, 0)
            for offset, count in order_counts.items()
        ],
    )
    periods_df = make_dataframe(
        spark,
        PERIODS,
        [{"start": minute(start), "end": minute(end)} for start, end in bounds],
    )
    assert values(
        aggregate_over_periods(periods_df, deltas_df, "start", "end"),
        "start",
        "end",
        "order_count",
    ) == [
        (
            minute(start),
            minute(end),
            sum(order_counts.get(offset, 0) for offset in range(start, end)),
        )
        for start, end in sorted(bounds)
    ]


# Runs that end at, start at, cross and narrowly miss midnight, and one that spans whole days.
ACTIVE_MINUTES = {
    "crossing": [-2, -1, 0, 1, 700, 1439, 2880, 2881, 2887],
    "long": [*range(1000, 5000), 5001, 9000],
    "near misses": [1437, 1438, 1440, 2879, 2881, 2886, 4317, 4323],
    "single": [3],
}


def make_active_minutes_df(spark):
    rows = [
        make_delta(minute(offset), 2, 0, 0, 0, dimension_value=name)
        for name, offsets in ACTIVE_MINUTES.items()
        for offset in offsets
    ]
    return make_dataframe(spark, MINUTE_DELTAS, rows)


def test_consecutive_runs_are_merged_across_midnight(spark):
    expected = []
    for name, offsets in ACTIVE_MINUTES.items():
        for _, run in groupby(enumerate(offsets), lambda pair: pair[1] - pair[0]):
            run_offsets = [offset for _, offset in run]
            expected.append(
                (
                    name,
                    minute(run_offsets[0]),
                    minute(run_offsets[-1] + 1),
                    2 * len(run_offsets),
                )
            )
    runs_df = find_consecutive_runs(
        make_active_minutes_df(spark),
        ["dimension_value"],
        [F.sum("order_count").alias("order_count")],
    )
    assert values(
        runs_df, "dimension_value", "run_start", "run_end", "order_count"
    ) == sorted(expected)


def test_gaps_are_found_within_and_across_days(spark):
    expected = [
        {
            "dimension_value": name,
            "gap_start": minute(previous + 1),
            "gap_end": minute(current),
            "gap_minutes": current - previous - 1,
        }
        for name, offsets in ACTIVE_MINUTES.items()
        for previous, current in zip(offsets, offsets[1:])
        if current - previous > 5
    ]
    gaps_df = find_gaps(make_active_minutes_df(spark), ["dimension_value"], 5)
    assert records(gaps_df.orderBy("dimension_value", "gap_start")) == expected
