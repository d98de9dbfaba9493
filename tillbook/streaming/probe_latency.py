"""Measure probe latency by matching streamed send and observation records for each event.

The stream is stateless. Each batch appends its earliest send and observation timestamps per event, and readers
take the minimum across batches. Either record can therefore arrive first, with any delay between them, and
replaying a batch does not change the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from tillbook.functions.clock import seconds_between
from tillbook.sources.datasets import Workspace, stream_table
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.tables import PROBE_SENDS, PROBE_SIGHTINGS, Table
from tillbook.streaming.runner import RunningStream

TIMEOUT_SECONDS = 180

PROBE_UPDATES = Table(
    "probe_updates",
    {
        "run_id": "bigint",
        "event_id": "string",
        "sent_at": "timestamp",
        "observed_at": "timestamp",
    },
)


def _earliest_probe_times(probes: DataFrame) -> DataFrame:
    min_timestamps = (F.min(name).alias(name) for name in ("sent_at", "observed_at"))
    return probes.groupBy("run_id", lower("event_id").alias("event_id")).agg(
        *min_timestamps
    )


def start_probe_matching(
    sends: DataFrame,
    sightings: DataFrame,
    store: Store,
    checkpoint: str,
    every: timedelta | None = None,
) -> RunningStream:
    def write_batch(probes: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            txn.append(PROBE_UPDATES, _earliest_probe_times(probes))

    return RunningStream(
        sends.unionByName(sightings, allowMissingColumns=True),
        write_batch,
        checkpoint,
        every,
    )


def compute_probe_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each sent event's latency and outcome: visible, timed out, or lost if not yet observed."""
    latency = col("latency_seconds")
    outcome = (
        when(latency.isNull(), "lost")
        .when(latency > TIMEOUT_SECONDS, "timed_out")
        .otherwise("visible")
    )
    return (
        _earliest_probe_times(snapshot.read(PROBE_UPDATES))
        .filter(col("sent_at").isNotNull())
        .withColumn("latency_seconds", seconds_between("sent_at", "observed_at"))
        .withColumn("outcome", outcome)
    )


def stream_probe_latency(
    spark: SparkSession, data_dir: str, *, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the send and observation tables and return the latency and outcome of each probe event."""
    workspace = Workspace(spark, "probe-latency")
    sends = stream_table(spark, data_dir, PROBE_SENDS, batch_bytes)
    observations = stream_table(spark, data_dir, PROBE_SIGHTINGS, batch_bytes)
    start_probe_matching(
        sends, observations, workspace.store, workspace.checkpoint
    ).wait()
    return compute_probe_outcomes(workspace.store.snapshot())
