"""Join and repartitioning helpers that handle key skew and reduce shuffling when one side is a small batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

NUM_SALTS = 32

# Broadcasting two million 64-bit hashes takes tens of megabytes, regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000

# Bitmap filter size in 64-bit words. The false positive rate is about 1.5% per million keys inserted.
SIEVE_WORDS = 1 << 20


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process across all cores.

    Adaptive execution sizes partitions by bytes and would coalesce such rows into far too few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    salts: int = NUM_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, splitting each key's rows in ``df`` into ``salts`` buckets by ``spread_by``.

    ``lookup_df`` is replicated once per salt, so use a single salt if it is large. That still helps: it
    forces a new shuffle of both sides, which adaptive execution needs in order to split a skewed partition.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(spread_by), salts))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str, batch_rows: int
) -> DataFrame:
    """Prefilter ``stored_df`` to rows whose ``key`` occurs in ``batch_df``. False positives are possible.

    If the batch's row count, ``batch_rows``, is within the broadcast limit, the table is filtered during its scan,
    so the exact join that follows shuffles about as many rows as the batch has. Otherwise it is returned unfiltered.
    """
    if batch_rows > MAX_BROADCAST_KEYS:
        return stored_df
    hashes_df = broadcast(batch_df.select(xxhash64(key).alias("key_hash")))
    return stored_df.join(hashes_df, xxhash64(key) == col("key_hash"), "left_semi")


def _word_and_bit(key_hash: Column) -> tuple[Column, Column]:
    return pmod(shiftright(key_hash, 6), SIEVE_WORDS), pmod(key_hash, 64).cast("int")


def build_bitmap_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a bitmap of at most ``SIEVE_WORDS`` rows from any number of 64-bit hashes."""
    word, bit = _word_and_bit(key_hash)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    return df.groupBy(word.alias("sieve_word")).agg(bit_or(mask).alias("sieve_bits"))


def apply_bitmap_filter(
    df: DataFrame, key_hash: Column, bitmap: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose hash matches ``bitmap``, without a shuffle. False positives are possible.

    Rows with the same hash are kept or dropped together. Use ``left_anti`` to get the complement.
    """
    word, bit = _word_and_bit(key_hash)
    is_set = (word == col("sieve_word")) & (bit_get("sieve_bits", bit) == 1)
    return df.join(broadcast(bitmap), is_set, how)
