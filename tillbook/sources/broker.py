"""Kafka source for order messages. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tillbook.operators.joins import MAX_BROADCAST_KEYS

DEFAULT_BATCH_ROWS = 10_000

_OFFSET_BITS = 48


class BrokerTopic:
    """A Kafka topic reader. ``client_settings`` are extra consumer properties, such as ``security.protocol``.

    ``batch_rows`` is capped at the broadcast limit, so that no micro-batch forces a shuffle of the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        batch_rows: int | None = None,
        client_settings: Mapping[str, str] | None = None,
    ):
        client_options = {
            f"kafka.{name}": value for name, value in (client_settings or {}).items()
        }
        source_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        self._spark = spark
        self._options = {**client_options, **source_options}
        self._batch_rows = min(batch_rows or DEFAULT_BATCH_ROWS, MAX_BROADCAST_KEYS)

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        return records_to_messages(
            self._spark.read.load(format="kafka", **self._options)
        )

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest offset, with at most ``batch_rows`` messages per micro-batch."""
        stream_options = {**self._options, "maxOffsetsPerTrigger": self._batch_rows}
        return records_to_messages(
            self._spark.readStream.load(format="kafka", **stream_options)
        )


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to order messages. The id combines partition and offset, so it is stable across replays."""
    partition = col("partition").cast("bigint")
    return records_df.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("message_id"),
        partition.alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )
