"""Event deduplication: each event ID counts once, regardless of how often or with what content it is delivered.

Every operator first reduces an ID's deliveries with map-side partial aggregation, so even an event
that is retried indefinitely contributes only one row per task to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from tillbook.operators.joins import (
    MAX_BROADCAST_KEYS,
    NUM_SALTS,
    prefilter_by_batch_keys,
    salted_join,
    build_bitmap_filter,
    apply_bitmap_filter,
)

# Event columns stored in the ledger. Deliveries that differ only in other columns are the same version.
CONTENT_COLUMNS = ("event_timestamp", "product", "category", "status", "total_amount")


def delivery_order() -> Column:
    return struct("received_at", "message_id")


def get_first_deliveries(orders: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` from the first delivery of each event."""
    first_delivery = min_by(struct(*columns), delivery_order())
    return (
        orders.groupBy("event_id")
        .agg(first_delivery.alias("first"))
        .select("event_id", "first.*")
    )


def accepted_versions(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each delivered event's accepted content: the ledger's if present, otherwise the first delivery's.

    ``received_at`` is the time of the first delivery. ``is_new`` is true if the ID is not in the ledger, and
    ``disputed`` is true if any delivery differs from the accepted content.
    """
    content = struct(*CONTENT_COLUMNS)
    deduplicated_df = orders.groupBy("event_id").agg(
        min_by(content, delivery_order()).alias("first"),
        F.min("received_at").alias("received_at"),
        (F.min(content) != F.max(content)).alias("varies"),
    )
    stored_df = ledger.select("event_id", content.alias("stored"))
    return (
        deduplicated_df.join(stored_df, "event_id", "left")
        .withColumn("accepted", coalesce("stored", "first"))
        .select(
            "event_id",
            "accepted.*",
            "received_at",
            col("stored").isNull().alias("is_new"),
            (col("varies") | (col("accepted") != col("first"))).alias("disputed"),
        )
    )


def sieved_versions(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ``accepted_versions`` for a large cached input, shuffling only a hash for new IDs delivered once."""
    id_hash = xxhash64("event_id")
    hashes_df = orders.select(id_hash.alias("hash")).union(ledger.select(id_hash))
    duplicate_bitmap = build_bitmap_filter(
        hashes_df.groupBy("hash").count().filter("count > 1"), col("hash")
    )
    unique_df = apply_bitmap_filter(
        orders, id_hash, duplicate_bitmap, "left_anti"
    ).select(
        "event_id",
        *CONTENT_COLUMNS,
        "received_at",
        lit(True).alias("is_new"),
        lit(False).alias("disputed")
    )
    return unique_df.unionByName(
        accepted_versions(
            apply_bitmap_filter(orders, id_hash, duplicate_bitmap), ledger
        )
    )


def find_conflicting_deliveries(
    orders: DataFrame, versions: DataFrame, disputed_count: int
) -> DataFrame:
    """Return the deliveries whose content differs from their event's row in ``accepted_versions``.

    ``disputed_count`` is the number of disputed rows in ``versions``. If it is small, only their deliveries are
    shuffled. If it is large, the rows are not replicated per salt, and adaptive execution handles skewed IDs.
    """
    disputed_df = versions.filter("disputed").select(
        "event_id", struct(*CONTENT_COLUMNS).alias("accepted")
    )
    candidates_df = prefilter_by_batch_keys(
        orders, disputed_df, "event_id", disputed_count
    )
    num_salts = NUM_SALTS if disputed_count <= MAX_BROADCAST_KEYS else 1
    joined_df = salted_join(
        candidates_df,
        disputed_df,
        ["event_id"],
        spread_by="message_id",
        salts=num_salts,
    )
    return joined_df.filter(struct(*CONTENT_COLUMNS) != col("accepted")).drop(
        "accepted"
    )


def get_undisputed_new_events(versions: DataFrame) -> DataFrame:
    """Return ledger rows for new events that have no conflicting deliveries."""
    return versions.filter(col("is_new") & ~col("disputed")).select(
        "event_id", *CONTENT_COLUMNS
    )
