"""Look up a batch's keys in a stored table, using file pruning to avoid a shuffle or full scan of the table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tillbook.operators import joins
from tillbook.sources.store import KEY_HASH, Snapshot, read_paths
from tillbook.sources.tables import Table


def stored_matches(
    snapshot: Snapshot, table: Table, batch_df: DataFrame, batch_rows: int
) -> DataFrame:
    """Return a superset of the rows in ``table`` whose key occurs in ``batch_df``, which has ``batch_rows`` rows.

    The store writes the key hash as a separate column, which acts as an index of eight bytes per row. Only files
    with a matching hash, no more than the batch has rows, are read in full. Adopted directories lack that column
    until they are compacted. If the batch exceeds the broadcast limit, the whole table is returned.
    """
    if batch_rows > joins.MAX_BROADCAST_KEYS:
        return snapshot.read(table)
    folders = snapshot.folders(table)
    paths = [folder for folder, day in folders.items() if day is None]
    if indexed_dirs := [folder for folder, day in folders.items() if day is not None]:
        index_df = (
            snapshot.spark.read.schema(f"{KEY_HASH} bigint")
            .parquet(*indexed_dirs)
            .select(KEY_HASH, "_metadata.file_path")
        )
        batch_hashes_df = broadcast(
            batch_df.select(xxhash64(table.key).alias(KEY_HASH))
        )
        matched_files_df = (
            index_df.join(batch_hashes_df, KEY_HASH, "left_semi")
            .select("file_path")
            .distinct()
        )
        paths += [unquote(row.file_path) for row in matched_files_df.collect()]
    return joins.prefilter_by_batch_keys(
        read_paths(snapshot.spark, table, paths), batch_df, table.key, batch_rows
    )
