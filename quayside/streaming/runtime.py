"""Checkpointing, triggers and default Spark settings for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.session import get_listing_settings, scoped_settings, get_task_slots
from quayside.streaming.redeliveries import DedupStore, DedupKey

# Applied unless the session overrides them: keep state in RocksDB rather than on the heap, use
# changelog checkpointing, and evict state during regular batches instead of no-data batches.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger of a streaming job.

    By default, a job processes all available data and returns. If ``every`` is set to a trigger
    interval such as ``"10 seconds"``, the query starts in the background and is returned while
    running. In both cases, restarting with the same checkpoint resumes where the job stopped.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch, token)`` for each batch. A replayed batch has the same token."""
        spark = stream.sparkSession

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Stateful streams disable adaptive query execution, but the batch's writes need it.
            with scoped_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(batch, f"{query_id[:8]}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        # File sources list files using the caller's session, not the query's cloned session.
        with scoped_settings(spark, get_listing_settings(spark)):
            with scoped_settings(spark, _get_missing_defaults(spark)):
                query = writer.start(checkpointLocation=str(self.checkpoint))
            if not self.every:
                query.awaitTermination()
        return query

    def start_distinct(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        dedup_key: DedupKey,
    ) -> StreamingQuery:
        """Like ``start``, but deduplicate redelivered records before calling ``handler``."""
        dedup_store = DedupStore(
            stream.sparkSession, f"{self.checkpoint}/deliveries", dedup_key
        )
        return self.start(
            stream,
            lambda batch, token: handler(dedup_store.first_time(batch, token), token),
        )


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    # State partitions are never coalesced at runtime, so default to one per task slot.
    defaults = _STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_slots(spark))
    }
    return {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
