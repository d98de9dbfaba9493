"""Skew-resistant joins and running totals for corpora with hot keys."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.sources.scratch import temporary_folder

# Tens of megabytes, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 20_000
MIN_ROWS_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in shared storage. Its results are valid until the context exits.

    Shuffle files are no longer needed once a table is written, so Spark is configured to clean them up immediately.
    """
    with temporary_folder(spark) as folder:
        table_ids = itertools.count()

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                df.write.parquet(path)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def broadcast_if_small(
    df: DataFrame, max_rows: int | None = None, otherwise: str = "merge"
) -> DataFrame:
    """Hint a broadcast join if ``df`` has few rows, or else apply the ``otherwise`` hint, overriding Spark's estimate.

    ``df`` should be materialized and have fixed-width rows.
    """
    return (
        broadcast(df)
        if df.count() <= (max_rows or MAX_BROADCAST_ROWS)
        else df.hint(otherwise)
    )


def join_group_stats(
    df: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``stats``, which has one row per key with its row count in ``n_rows``.

    A hot key has over ``1 / MAX_HOT_KEYS`` of the counted rows, so there are at most ``MAX_HOT_KEYS``. Their stats
    are broadcast to avoid skewed partitions, and only the remaining rows are shuffled. Both inputs are read
    more than once and should be materialized.
    """
    total_rows = stats.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = col("n_rows") > max(total_rows // MAX_HOT_KEYS, 1)
    hot_stats = stats.filter(is_hot)
    non_hot_rows = df.join(broadcast(hot_stats.select(*keys)), list(keys), "left_anti")
    return df.join(broadcast(hot_stats), list(keys)).unionByName(
        non_hot_rows.join(stats.filter(~is_hot), list(keys), how)
    )


def join_with_salted_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, key_counts: DataFrame, salt_by: Column
) -> DataFrame:
    """Inner join ``df`` to a ``lookup`` whose rows are too wide to broadcast, salting the hot keys.

    ``key_counts`` is a materialized table of ``n_rows`` per key. A hot key's rows are hashed on ``salt_by`` into
    buckets of about ``1 / MAX_HOT_KEYS`` of all rows. Lookup rows are replicated only for hot keys, of which there
    are at most ``MAX_HOT_KEYS``.
    """
    total_rows = key_counts.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(total_rows // MAX_HOT_KEYS, MIN_ROWS_PER_SALT)
    hot_keys = broadcast(
        key_counts.filter(col("n_rows") > rows_per_salt).select(
            key, ceil(col("n_rows") / rows_per_salt).alias("salt")
        )
    )
    n_salts = coalesce("salt", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def with_offsets(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], size: str
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``size`` per group, ordered by ``bucket`` and then ``order``.

    Each window partition holds only the rows of one bucket, or one total per bucket of a group.
    """

    def exclusive_sum(partition_by: Sequence[str], order_by: Sequence[str]):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(size).over(window) - col(size)

    bucket_totals = df.groupBy(*group, bucket).agg(F.sum(size).alias(size))
    bucket_offsets = bucket_totals.select(
        *group, bucket, exclusive_sum(group, [bucket]).alias("offset")
    )
    joined = df.join(bucket_offsets, [*group, bucket])
    return joined.withColumn(
        "offset", col("offset") + exclusive_sum([*group, bucket], order)
    )
