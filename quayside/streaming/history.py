"""Version history (SCD Type 2) of a CDC table, with a validity interval for each row version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import skew_safe_join
from quayside.session import cached
from quayside.storage.tables import AggregateTable
from quayside.streaming.changes import parse_changes
from quayside.streaming.runtime import StreamRun

# Sort each key's changes in buckets ("runs") of this many offsets to spread hot keys across tasks.
OFFSETS_PER_RUN = 1 << 16

_CHANGE_COLUMNS = ["row_key", "partition_no", "msg_offset", "after", "changed_at"]


class ChangeHistory:
    """Change events from one topic, each stored with the ``next`` change to the same row.

    A late event can only move ``next`` earlier, so batches are append-only and reads take the
    minimum ``next``. The result is independent of message order, batching and duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id"):
        self._key = key
        self._table = AggregateTable(
            spark,
            path,
            lambda df: df.groupBy(_CHANGE_COLUMNS).agg(F.min("next").alias("next")),
        )

    def follow(
        self, messages: DataFrame, row_schema: str, run: StreamRun
    ) -> StreamingQuery:
        """Append each micro-batch of a CDC stream, ignoring messages without a row key."""
        changes = (
            parse_changes(messages, row_schema)
            .withColumn("row_key", coalesce("after", "before")[self._key])
            .dropna(subset="row_key")
            .select(_CHANGE_COLUMNS)
        )
        self._table.create(_with_next_change(changes).schema)
        return run.start(changes, self._add_batch)

    def read(self) -> DataFrame:
        """Return every row version with its partition, offset and validity columns.

        ``next_offset`` and ``valid_to`` come from the row's next change, which may be a delete.
        """
        return (
            self._table.read()
            .filter(col("after").isNotNull())
            .select(
                "after.*",
                "partition_no",
                "msg_offset",
                col("changed_at").alias("valid_from"),
                col("next.changed_at").alias("valid_to"),
                col("next.msg_offset").alias("next_offset"),
                col("next").isNull().alias("is_current"),
            )
        )

    def as_of(self, offset: int) -> DataFrame:
        """Return the table snapshot after applying changes up to and including ``offset``."""
        is_still_valid = col("is_current") | (col("next_offset") > offset)
        return self.read().filter((col("msg_offset") <= offset) & is_still_valid)

    def _add_batch(self, batch: DataFrame, token: str) -> None:
        with cached(batch):
            changes = (
                batch.union(self._neighbours(batch)) if self._table.exists() else batch
            )
            self._table.append(_with_next_change(changes), token)

    def _neighbours(self, batch: DataFrame) -> DataFrame:
        """Return stored changes for the batch's keys, from the last one before the batch onward."""
        min_offsets = batch.groupBy("row_key").agg(
            F.min("msg_offset").alias("first_new")
        )
        return (
            skew_safe_join(self._table.unreduced(), min_offsets, ["row_key"])
            .filter(col("next").isNull() | (col("next.msg_offset") >= col("first_new")))
            .select(_CHANGE_COLUMNS)
        )


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``next``, the following change to the same key in the input."""
    position = struct("msg_offset", "partition_no", "changed_at")
    run_keys = ["row_key", "run"]
    changes = changes.withColumn("run", floor(col("msg_offset") / OFFSETS_PER_RUN))
    next_run_start = lead(F.min(position)).over(
        Window.partitionBy("row_key").orderBy("run")
    )
    window = Window.partitionBy(run_keys).orderBy("msg_offset", "partition_no")
    return skew_safe_join(
        changes.repartition(*run_keys)
        .distinct()
        .withColumn("in_run", lead(position).over(window)),
        changes.groupBy(run_keys).agg(next_run_start.alias("after_run")),
        run_keys,
    ).select(*_CHANGE_COLUMNS, coalesce("in_run", "after_run").alias("next"))
