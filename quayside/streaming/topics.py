"""Message streams with the columns ``topic, partition_no, msg_offset, msg_key, msg_value, ts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import DataStreamReader

from quayside.functions.columns import ColumnOrName
from quayside.functions.text import decode_utf8
from quayside.functions.times import to_utc_ntz
from quayside.session import get_task_slots
from quayside.streaming.redeliveries import DedupKey

MESSAGE_ID = ("topic", "partition_no", "msg_offset")
MESSAGE = DedupKey(MESSAGE_ID)

# Approximate micro-batch size limits per task slot when processing a backlog.
BATCH_BYTES_PER_SLOT = 256 << 20
BATCH_MESSAGES_PER_SLOT = 250_000
# By default, Spark silently skips new files with a timestamp over a week older than the latest.
_ANY_AGE = "36500d"

# CDC topics are named server.database.table.
_THREE_PART_TOPIC = r"([^.]+)\.([^.]+)\.([^.]+)"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose batch size limit scales with the cluster's task slots."""
    batch_bytes = get_task_slots(spark) * BATCH_BYTES_PER_SLOT
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge=_ANY_AGE)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table from a single file or a directory that receives new files."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    # The file source rejects a single file path but accepts a glob that matches one file.
    pattern = f"{parent}{separator}{{{name}}}"
    return file_stream(spark).schema(spark.read.parquet(path).schema).parquet(pattern)


def read_topic(spark: SparkSession, source: str, topic: str | None = None) -> DataFrame:
    """Subscribe to one topic, or all topics by default, starting from the earliest offset.

    ``source`` is a Parquet table of messages, or ``kafka://host:port,...`` if Spark's Kafka
    connector is on the classpath.
    """
    if not source.startswith("kafka://"):
        messages = stream_table(spark, source)
        return messages if topic is None else messages.filter(col("topic") == topic)
    options = {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
    options["kafka.bootstrap.servers"] = source.removeprefix("kafka://")
    options["maxOffsetsPerTrigger"] = get_task_slots(spark) * BATCH_MESSAGES_PER_SLOT
    return kafka_records_to_messages(
        spark.readStream.load(format="kafka", startingOffsets="earliest", **options)
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        decode_utf8("key").alias("msg_key"),
        decode_utf8("value").alias("msg_value"),
        to_utc_ntz("timestamp").alias("ts"),
    )


def route_topic(
    topic: ColumnOrName, pattern: str = _THREE_PART_TOPIC, replacement: str = "$3"
) -> Column:
    """Rename topics that fully match ``pattern``, by default to their table name."""
    return regexp_replace(topic, rf"\A(?:{pattern})\z", replacement)
