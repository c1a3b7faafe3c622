"""Poll a table incrementally by a timestamp column and publish new rows as JSON messages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType, TimestampType

from quayside.functions.columns import named
from quayside.functions.times import to_utc_ntz
from quayside.sinks.datasets import write_parquet
from quayside.storage.formats import JSON_OPTIONS
from quayside.storage.location import Location
from quayside.streaming.topics import file_stream

_MESSAGE_SCHEMA = "topic string, poll_no int, msg_value string, ts timestamp_ntz"


class PolledTopic:
    """A topic named ``prefix + table``, stored under ``root`` with one directory per poll.

    A poll's messages and high-water mark are committed in a single rename, so an interruption
    causes no data loss or duplicates. Like a streaming checkpoint, this requires a file system
    with atomic renames.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, prefix: str = ""):
        self.name = prefix + table
        self._spark = spark
        self._folder = Location(spark, f"{root}/{self.name}")

    def poll(
        self, df: DataFrame, time_column: str, payload: Column | None = None
    ) -> None:
        """Publish the rows whose timestamp is greater than the high-water mark.

        ``df`` may be any source, including a JDBC table; the filter is pushed down and the source
        is read once. ``payload`` is the struct to serialize and defaults to the whole row. Because
        polling relies on the timestamp alone, rows with a null timestamp and late rows at or
        before the high-water mark are never published.
        """
        ts, last_ts = named(time_column), self.position()
        ts_type = df.schema[time_column].dataType
        utc_ts = to_utc_ntz(ts) if isinstance(ts_type, TimestampType) else ts
        is_new = ts > lit(f"{last_ts}Z").cast(ts_type) if last_ts else ts.isNotNull()
        poll_no = len(self._polls()) + 1
        value = struct("*") if payload is None else payload
        messages = df.filter(is_new).select(
            lit(self.name).alias("topic"),
            lit(poll_no).alias("poll_no"),
            to_json(value, {**JSON_OPTIONS, "ignoreNullFields": "false"}).alias(
                "msg_value"
            ),
            utc_ts.cast("timestamp_ntz").alias("ts"),
        )
        staging = self._folder / f"_polling-{uuid.uuid4().hex}"
        staged_messages = write_parquet(messages, str(staging))
        max_ts = staged_messages.agg(F.max("ts").cast("string")).first()[0]
        (staging / "_position").create(max_ts or last_ts or "")
        staging.move_to(self._folder / f"poll-{poll_no:09d}")

    def position(self) -> str | None:
        """Return the high-water mark (the latest published timestamp) as a UTC string."""
        polls = self._polls()
        return (polls and (self._folder / polls[-1] / "_position").read_text()) or None

    def read(self) -> DataFrame:
        """Return all published messages as ``topic, poll_no, msg_value, ts``."""
        return self._spark.read.schema(_MESSAGE_SCHEMA).parquet(
            f"{self._folder}/poll-*"
        )

    def rows(self, schema: StructType | str) -> DataFrame:
        """Deserialize all published rows, prepending the ``topic`` and ``poll_no`` columns."""
        parsed = self.read().withColumn(
            "row", from_json("msg_value", schema, JSON_OPTIONS)
        )
        return parsed.select("topic", "poll_no", "row.*")

    def subscribe(self) -> DataFrame:
        """Return the published messages as a streaming DataFrame."""
        return (
            file_stream(self._spark)
            .schema(_MESSAGE_SCHEMA)
            .parquet(f"{self._folder}/poll-*")
        )

    def _polls(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("poll-")]
