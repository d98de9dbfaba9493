"""What an executor holds, its shuffle output and its cached blocks, can vanish between any two steps."""

import pytest

from tests.comparison import assert_same_rows, query_duckdb
from tillbook.catalog import discover_queries
from tillbook.sources.store import Transaction
from tillbook.sqltext import render_statement


def test_a_loss_makes_spark_compute_rows_again(spark, lose_executors):
    drawn = (
        spark.range(4)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
        .repartition(2)
        .persist()
    )
    first = set(drawn.collect())
    assert set(drawn.collect()) == first
    lose_executors()
    assert set(drawn.collect()).isdisjoint(first)
    drawn.unpersist()


@pytest.mark.parametrize(
    "name",
    [
        "category_outcome_mix",
        "conflict_resolution",
        "ingest_batch_log",
        "ledger_retention",
        "minute_table_repair",
        "order_stream_ingest",
        "raw_order_landing",
        "stream_minute_finalization",
        "stream_quarantine",
    ],
)
def test_losses_before_every_write_and_before_the_result_is_read_change_nothing(
    spark, awkward_dir, monkeypatch, lose_executors, name
):
    def after_a_loss(write):
        def losing_write(*arguments):
            lose_executors()
            return write(*arguments)

        return losing_write

    for write in (Transaction.append, Transaction.replace):
        monkeypatch.setattr(Transaction, write.__name__, after_a_loss(write))
    result = discover_queries()[name](spark, awkward_dir)
    lose_executors()
    assert_same_rows(
        result.toArrow(), query_duckdb(awkward_dir, render_statement(name))
    )
