"""Time-partitioned JSON archives of messages and log lines, and their compaction."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, octet_length
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.errors import VerificationError
from quayside.functions.hashing import checksum, row_hash
from quayside.operators.partitioning import rebalance_for_write
from quayside.session import get_listing_settings, materialize, scoped_settings
from quayside.sinks.datasets import overwrite_partitions
from quayside.storage.formats import JSON_OPTIONS
from quayside.storage.location import Location
from quayside.streaming.redeliveries import DedupKey
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import MESSAGE, MESSAGE_ID

TOPIC_DAY_COLUMNS = ["topic", "archive_day"]
ARCHIVED_MESSAGE_SCHEMA = (
    "partition_no int, msg_offset bigint, msg_key string, msg_value string, ts timestamp_ntz, "
    "topic string, archive_day date"
)


def archive_stream(
    records_df: DataFrame,
    dedup_key: DedupKey,
    path: str,
    partition_by: Sequence[str],
    run: StreamRun,
    compression: str = "none",
) -> StreamingQuery:
    """Deduplicate a stream and write it as JSON Lines, partitioned by ``partition_by``.

    Each micro-batch gets its own subpartition, so late records are added without rewriting
    existing data and a replayed batch overwrites only its own files.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        output_df = rebalance_for_write(batch_df, partition_by).withColumn(
            "batch", lit(token)
        )
        overwrite_partitions(
            output_df,
            path,
            [*partition_by, "batch"],
            "json",
            compression=compression,
            **JSON_OPTIONS,
        )

    return run.start_distinct(records_df, write_batch, dedup_key)


def read_archive(
    spark: SparkSession, path: str, schema: str, file_format: str = "json"
) -> DataFrame:
    """Read an archive with an explicit schema, which may include partition columns.

    A malformed record fails the read. Returns an empty DataFrame if nothing has been archived yet.
    """
    if not Location(spark, path).exists():
        return spark.createDataFrame([], schema)
    with scoped_settings(spark, get_listing_settings(spark)):
        records_df = spark.read.load(
            path, file_format, schema, mode="FAILFAST", **JSON_OPTIONS
        )
    return records_df.select(StructType.fromDDL(schema).names)


def archive_topic(messages_df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Archive deduplicated messages as gzipped JSON, partitioned by topic, UTC day and hour."""
    df = messages_df.withColumns(
        {"archive_day": col("ts").cast("date"), "hour": hour("ts")}
    )
    return archive_stream(df, MESSAGE, path, [*TOPIC_DAY_COLUMNS, "hour"], run, "gzip")


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    target_path: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compact a topic archive, or only the given ``days``, into deduplicated Parquet.

    Only the days read are overwritten in ``target_path``. Source and target are then re-read to
    reconcile each day's distinct message count and checksum. Returns, per topic and day,
    ``archived_count``, ``message_count``, ``value_bytes``, ``first_ts`` and ``last_ts``.
    """

    def read_selected_days(path: str, file_format: str) -> DataFrame:
        # Partition paths encode empty and null values identically, and topics are never null.
        df = read_archive(spark, path, ARCHIVED_MESSAGE_SCHEMA, file_format).fillna(
            {"topic": ""}
        )
        return df if days is None else df.filter(col("archive_day").isin(list(days)))

    archived_df = read_selected_days(archive_path, "json")
    overwrite_partitions(
        rebalance_for_write(archived_df.distinct(), TOPIC_DAY_COLUMNS),
        target_path,
        TOPIC_DAY_COLUMNS,
    )

    content_hash = row_hash(archived_df.schema)
    validation_aggs = [
        count("*").alias("message_count"),
        checksum("content").alias("checksum"),
    ]
    source_stats_df = (
        archived_df.groupBy(*MESSAGE_ID, "archive_day", content_hash.alias("content"))
        .count()
        .groupBy(TOPIC_DAY_COLUMNS)
        .agg(*validation_aggs, F.sum("count").alias("archived_count"))
    )
    target_stats_df = (
        read_selected_days(target_path, "parquet")
        .withColumn("content", content_hash)
        .groupBy(TOPIC_DAY_COLUMNS)
        .agg(
            *validation_aggs,
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    joined_df = source_stats_df.join(
        target_stats_df, [*TOPIC_DAY_COLUMNS, "message_count", "checksum"], "left"
    )
    report_df = materialize(joined_df, "compaction")
    mismatch = (
        report_df.filter(col("value_bytes").isNull()).select(TOPIC_DAY_COLUMNS).first()
    )
    if mismatch:
        raise VerificationError(f"{mismatch} differs from the archive")
    return report_df.select(
        *TOPIC_DAY_COLUMNS,
        "archived_count",
        "message_count",
        "value_bytes",
        "first_ts",
        "last_ts",
    )
