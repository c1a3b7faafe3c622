"""Change data capture (CDC) for messages with ``{before, after, source, op, ts_ms}`` envelopes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import evaluate_once
from quayside.functions.json_values import (
    is_object,
    parse_json,
    get_typed_value,
    json_reject_reason,
)
from quayside.functions.paths import safe_folder
from quayside.functions.times import from_epoch_millis
from quayside.operators.ranking import latest_per_key
from quayside.storage.tables import AggregateTable, StoredTable
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import MESSAGE, MESSAGE_ID, route_topic

# Sort key for changes to the same row; the highest value is the latest change.
CHANGE_ORDER = ("msg_offset", "partition_no", "topic")


def parse_changes(messages_df: DataFrame, row_schema: str) -> DataFrame:
    """Add ``is_object, database_name, table_name, op, before, after, changed_at`` to messages."""
    envelope = col("_envelope")
    fields = {
        "is_object": is_object(envelope),
        "database_name": get_typed_value(envelope, "string", "source", "db"),
        "table_name": get_typed_value(envelope, "string", "source", "table"),
        "op": get_typed_value(envelope, "string", "op"),
        "before": get_typed_value(envelope, row_schema, "before"),
        "after": get_typed_value(envelope, row_schema, "after"),
        "changed_at": from_epoch_millis(get_typed_value(envelope, "bigint", "ts_ms")),
    }
    parsed_df = messages_df.withColumn(
        "_envelope", evaluate_once(parse_json("msg_value"))
    )
    return parsed_df.withColumns(fields).drop("_envelope")


def read_changes(
    messages_df: DataFrame, row_schema: str, databases: Collection[str]
) -> DataFrame:
    """Parse change events and filter them to the given databases."""
    return parse_changes(messages_df, row_schema).filter(
        col("database_name").isin(list(databases))
    )


def unwrap_changes(changes_df: DataFrame) -> DataFrame:
    """Return each change's after image and message ID. Deletes have no image and are dropped."""
    return changes_df.filter(col("after").isNotNull()).select("after.*", *MESSAGE_ID)


class ChangeLogStore:
    """Stores change events partitioned by routed topic, alongside malformed messages."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by=["is_object", "route"])

    def capture(
        self,
        messages_df: DataFrame,
        row_schema: str,
        databases: Collection[str],
        run: StreamRun,
    ) -> StreamingQuery:
        """Store deduplicated change events for the given databases, routed by table name."""
        is_valid = col("is_object")

        def route_changes(batch_df: DataFrame) -> DataFrame:
            return (
                parse_changes(batch_df, row_schema)
                .filter(~is_valid | col("database_name").isin(list(databases)))
                .withColumn("routed_topic", route_topic("topic"))
                .withColumn("route", safe_folder("routed_topic"))
                .withColumn("msg_value", when(~is_valid, col("msg_value")))
            )

        def write_batch(batch_df: DataFrame, token: str) -> None:
            self._table.append(route_changes(batch_df), token)

        self._table.create(route_changes(messages_df).schema)
        return run.start_distinct(
            messages_df.dropna(subset="msg_value"), write_batch, MESSAGE
        )

    def changes(self) -> DataFrame:
        return (
            self._table.read()
            .filter("is_object")
            .drop("is_object", "route", "msg_value")
        )

    def unreadable(self) -> DataFrame:
        """Return non-null messages that are not JSON objects, with the reason in ``problem``."""
        rejected_df = self._table.read().filter(~col("is_object"))
        return rejected_df.select(
            *MESSAGE_ID, "msg_value", json_reject_reason("msg_value").alias("problem")
        )


class UpsertTable:
    """Maintains the latest after image of each row in one table. Deletes are ignored.

    Each row stores its source message's position, so the result is unaffected by message order,
    batching or duplicates, and the stream can be stateless.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id"):
        self._key = key
        self._table = AggregateTable(
            spark, path, lambda df: latest_per_key(df, [key], CHANGE_ORDER)
        )

    def follow(
        self, messages_df: DataFrame, row_schema: str, run: StreamRun
    ) -> StreamingQuery:
        """Upsert each micro-batch of a CDC stream into the table, creating it if needed."""
        updates_df = unwrap_changes(parse_changes(messages_df, row_schema)).dropna(
            subset=self._key
        )
        self._table.create(updates_df.schema)
        return run.start(updates_df, self._table.append)

    def read(self) -> DataFrame:
        return self._table.read()


class DatabaseReplica:
    """A CDC replica of a source database, partitioned by table, with deletes applied.

    A delete leaves a tombstone with its message position, so an older, late-arriving change
    cannot restore the row.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id"):
        self._key = key
        key_cols = ["table_folder", "table_name", "row_key"]
        self._table = AggregateTable(
            spark,
            path,
            lambda df: latest_per_key(df, key_cols, CHANGE_ORDER),
            partition_by=["table_folder"],
        )

    def follow(
        self, messages_df: DataFrame, row_schema: str, database: str, run: StreamRun
    ) -> StreamingQuery:
        """Apply each micro-batch of changes to the replica, creating new tables as needed."""
        changes_df = (
            read_changes(messages_df, row_schema, [database])
            .select(
                safe_folder("table_name").alias("table_folder"),
                "table_name",
                coalesce("after", "before")[self._key].alias("row_key"),
                "after",
                *MESSAGE_ID,
            )
            .dropna(subset=["table_name", "row_key"])
        )
        self._table.create(changes_df.schema)
        return run.start(changes_df, self._table.append)

    def read(self, table_name: str | None = None) -> DataFrame:
        """Return non-deleted rows with their ``table_name``, for one table or all tables."""
        active_df = self._table.read().filter(col("after").isNotNull())
        if table_name is not None:
            active_df = active_df.filter(
                col("table_folder") == safe_folder(lit(table_name))
            )
        return active_df.select("table_name", "after.*")
