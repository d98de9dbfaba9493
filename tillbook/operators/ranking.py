"""Rank and paginate rows without moving them all to a single partition. Sort orders must have no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillbook.sources.scratch import checkpoint_dataframe


def paginate(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    offset: int,
    position_col: str,
) -> DataFrame:
    """Return one page of ``df``, with a 1-based ``position_col`` across all pages and a ``has_more`` flag.

    Each task keeps only its top ``offset + limit + 1`` rows, and only ``limit + 1`` rows are numbered.
    """
    page_df = df.orderBy(*order_by).offset(offset).limit(limit + 1)
    ordered_window = Window.orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = page_df.withColumns(
        {
            position_col: row_number().over(ordered_window).cast("bigint") + offset,
            "has_more": count("*").over(unbounded_window) > limit,
        }
    )
    return numbered_df.filter(col(position_col) <= offset + limit)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based global rank by sorting into range partitions and offsetting each by the preceding row count.

    Partition boundaries are sampled, so the sorted rows are checkpointed to give both reads the same partitions.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("range").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    partition_offsets = partition_stats.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("last")).alias("shift"),
    )
    # The broadcast holds one row per shuffle partition, regardless of input size.
    joined_df = sorted_df.join(broadcast(partition_offsets), "range")
    return joined_df.select(*df.columns, (col("serial") + col("shift")).alias(rank_col))
