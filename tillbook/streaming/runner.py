"""Run a streaming query with a ``foreachBatch`` sink that commits each micro-batch."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillbook.sources.store import Transaction
from tillbook.sources.topic import SliceStream, Source, small_input_splits

BatchSink = Callable[[DataFrame, int], object]

# Without this setting, a cached batch keeps all shuffle partitions, so even a tiny batch writes one file for each.
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Batches are bounded and cached only briefly, so selecting a compression codec per column is not worth the cost.
_COMPRESS_CACHED_ROWS = "spark.sql.inMemoryColumnarStorage.compressed"

# A busy stream's batch falls in one date partition. At the 64 MB default, few tasks would write and aggregate it.
_BYTES_PER_TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_BATCH_BYTES_PER_TASK = "16m"


class RunningStream:
    """A started query that triggers at the interval ``every`` until stopped or, if unset, drains its source and ends.

    ``on_end`` is called by ``stop``, and by ``wait`` if the query has terminated.
    """

    def __init__(
        self,
        source: Source,
        sink: BatchSink,
        checkpoint: str,
        every: timedelta | None = None,
        on_end: Callable[[], object] = lambda: None,
    ):
        self._source = source
        self._sink = sink
        self._on_end = on_end
        self._failure: Exception | None = None
        stream_df = source.notices if isinstance(source, SliceStream) else source
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
            )
        self.query = writer.foreachBatch(self._deliver).start()

    def wait(self, timeout_seconds: float | None = None) -> None:
        """Block until the query terminates or the timeout expires. Re-raise the original error if the sink fails."""
        try:
            self.query.awaitTermination(timeout_seconds)
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
        finally:
            if not self.query.isActive:
                self._on_end()

    def stop(self) -> None:
        self.query.stop()
        self._on_end()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use the query's cloned session, so these settings do not affect the caller's session.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_PLANS, True)
        batch_df.sparkSession.conf.set(_COMPRESS_CACHED_ROWS, False)
        if batch_df.sparkSession.conf.get(_BYTES_PER_TASK, None) is None:
            batch_df.sparkSession.conf.set(_BYTES_PER_TASK, _BATCH_BYTES_PER_TASK)
        try:
            with small_input_splits(batch_df.sparkSession):
                self._sink(
                    (
                        self._source.rows_of(batch_df)
                        if isinstance(self._source, SliceStream)
                        else batch_df
                    ),
                    batch_id,
                )
        except Exception as exc:
            self._failure = exc
            raise


def register_source(txn: Transaction, job: str, source: str) -> None:
    """Record a job's source and reject any other. Aggregates have no lineage, so a second source would double-count."""
    if txn.base.marks.get(f"{job}_source", source) != source:
        raise RuntimeError(
            f"{job} was built from another source or with another checkpoint"
        )
    txn.marks[f"{job}_source"] = source


def claim_batch(txn: Transaction, job: str, batch_id: int) -> bool:
    """Return whether the batch is new to ``job``, based on query ID and batch ID. If so, mark it as processed."""
    register_source(
        txn, job, txn.base.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    )
    if batch_id <= txn.base.marks.get(f"{job}_batch", -1):
        return False
    txn.marks[f"{job}_batch"] = batch_id
    return True
