"""Streaming and batch jobs over broker topics and application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, struct

from quayside.functions.times import from_epoch_millis, to_epoch_millis
from quayside.operators.aggregates import frequent_values
from quayside.operators.filters import term_filter
from quayside.operators.joins import union_by_name
from quayside.session import enable_json, new_work_dir
from quayside.sources.tables import read_table, table_path
from quayside.storage.tables import StoredTable
from quayside.streaming import archives, changes, logs, topics, word_counts
from quayside.streaming.history import ChangeHistory
from quayside.streaming.polling import PolledTopic
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import MESSAGE, MESSAGE_ID

TOPIC_PREFIX = "mytest."
POLLED_TOPIC = "mytest.todo"
CHANGE_TOPIC = "mytest.test.todo"
DATABASE = "test"
TODO_ROW = "id bigint, title string, EVENT_TIME bigint"

_MESSAGES, _LINES = "topic_messages", "log_lines"


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute word counts for a topic stream, along with the text output lines."""
    work_dir = new_work_dir(spark, "word-counts")
    counts = word_counts.WordCounts(spark, work_dir)
    counts.follow(
        _read_topic_stream(spark, data_dir, POLLED_TOPIC),
        _create_stream_run(work_dir),
        MESSAGE,
    )
    return counts.read_with_lines()


def table_to_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish database rows to a JSON topic and compute per-minute word counts from it."""
    work_dir = new_work_dir(spark, "table-word-counts")
    topic = PolledTopic(spark, f"{work_dir}/topics", "events", TOPIC_PREFIX)
    counts = word_counts.WordCounts(spark, work_dir)
    message = struct(
        col("event_id").alias("id"),
        regexp_replace("event_type", r"[^\x20-\x7e]", " ").alias("title"),
        to_epoch_millis("ts").alias("EVENT_TIME"),
    )
    events = read_table(spark, data_dir, "events")
    word_counts.table_to_word_counts(
        events, "ts", topic, counts, f"{work_dir}/checkpoint", message
    )
    return counts.read()


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the polled topic's messages and tokenize them into one row per word."""
    messages = _read_topic_batch(spark, data_dir, POLLED_TOPIC).select(
        "partition_no", "msg_offset", "msg_value"
    )
    return word_counts.tokenize_words(messages.distinct())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.5% in a topic, using a fixed-size sketch."""
    words = word_counts.tokenize_words(_read_topic_batch(spark, data_dir, POLLED_TOPIC))
    frequent_words = frequent_values(words, "word", share=0.005, error=0.001)
    return frequent_words.withColumnRenamed("total", "total_words")


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture one database's CDC events from all topics and route them by table."""
    enable_json(spark)
    work_dir = new_work_dir(spark, "changes")
    change_log = changes.ChangeLogStore(spark, f"{work_dir}/log")
    change_log.capture(
        _read_topic_stream(spark, data_dir),
        TODO_ROW,
        [DATABASE],
        _create_stream_run(work_dir),
    )
    return change_log.changes().select(
        *MESSAGE_ID,
        "routed_topic",
        "op",
        coalesce("after.id", "before.id").alias("row_id"),
        col("before.title").alias("old_title"),
        col("after.title").alias("new_title"),
        "changed_at",
    )


def route_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic and delivery count for each source topic."""
    delivery_counts = (
        read_table(spark, data_dir, _MESSAGES)
        .groupBy("topic")
        .agg(count("*").alias("delivery_count"))
    )
    return delivery_counts.select(
        "topic", topics.route_topic("topic").alias("routed_topic"), "delivery_count"
    )


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten one database's CDC envelopes into one record per row version."""
    enable_json(spark)
    messages = read_table(spark, data_dir, _MESSAGES).select(*MESSAGE_ID, "msg_value")
    change_events = changes.read_changes(messages.distinct(), TODO_ROW, [DATABASE])
    return _with_event_time(changes.unwrap_changes(change_events))


def upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a CDC stream's after-images into a replica table and return its rows."""
    enable_json(spark)
    work_dir = new_work_dir(spark, "upserts")
    table = changes.UpsertTable(spark, f"{work_dir}/table")
    table.follow(
        _read_topic_stream(spark, data_dir, CHANGE_TOPIC),
        TODO_ROW,
        _create_stream_run(work_dir),
    )
    return _with_event_time(table.read()).select(
        "id", "title", "event_time", "msg_offset"
    )


def replica_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate every table in a database from its CDC stream, including deletes."""
    enable_json(spark)
    work_dir = new_work_dir(spark, "replica")
    replica = changes.DatabaseReplica(spark, f"{work_dir}/tables")
    replica.follow(
        _read_topic_stream(spark, data_dir),
        TODO_ROW,
        DATABASE,
        _create_stream_run(work_dir),
    )
    return _with_event_time(replica.read())


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row version in a table's CDC stream with its validity period (SCD Type 2)."""
    enable_json(spark)
    work_dir = new_work_dir(spark, "history")
    history = ChangeHistory(spark, f"{work_dir}/table")
    history.follow(
        _read_topic_stream(spark, data_dir, CHANGE_TOPIC),
        TODO_ROW,
        _create_stream_run(work_dir),
    )
    validity_columns = ["valid_from", "valid_to", "next_offset", "is_current"]
    return _with_event_time(history.read()).select(
        "id", "partition_no", "msg_offset", "title", "event_time", *validity_columns
    )


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a topic as compressed JSON partitioned by day, and return the archived messages."""
    work_dir = new_work_dir(spark, "topic-archive")
    archives.archive_topic(
        _read_topic_stream(spark, data_dir, POLLED_TOPIC),
        f"{work_dir}/archive",
        _create_stream_run(work_dir),
    )
    archived = archives.read_archive(
        spark, f"{work_dir}/archive", archives.ARCHIVED_MESSAGE_SCHEMA
    )
    return archived.select(
        "partition_no", "msg_offset", "archive_day", "msg_key", "msg_value", "ts"
    )


def archive_log_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the lines tagged ``log.**`` in one-minute slices, and return the archived lines."""
    work_dir = new_work_dir(spark, "log-archive")
    lines = topics.stream_table(spark, table_path(data_dir, _LINES))
    logs.archive_log_slices(lines, f"{work_dir}/archive", _create_stream_run(work_dir))
    return archives.read_archive(
        spark, f"{work_dir}/archive", logs.ARCHIVED_LINE_SCHEMA
    )


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each log line as a document to two sinks: a searchable collection and a JSON copy."""
    work_dir = new_work_dir(spark, "ingest")
    sinks = {
        "collection": StoredTable(spark, f"{work_dir}/collection"),
        "echo": StoredTable(spark, f"{work_dir}/echo", file_format="json"),
    }
    lines = topics.stream_table(spark, table_path(data_dir, _LINES))
    logs.ingest_lines(lines, list(sinks.values()), _create_stream_run(work_dir))
    return union_by_name(
        table.read().select(lit(name).alias("output_name"), "*")
        for name, table in sinks.items()
    )


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving log lines per minute, logger and level."""
    return logs.log_level_counts(read_table(spark, data_dir, _LINES))


def _read_topic_stream(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    return topics.read_topic(spark, table_path(data_dir, _MESSAGES), topic)


def _read_topic_batch(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return term_filter(read_table(spark, data_dir, _MESSAGES), "topic", topic)


def _create_stream_run(work_dir: str) -> StreamRun:
    return StreamRun(f"{work_dir}/checkpoint")


def _with_event_time(df: DataFrame) -> DataFrame:
    converted = df.withColumn("EVENT_TIME", from_epoch_millis("EVENT_TIME"))
    return converted.withColumnRenamed("EVENT_TIME", "event_time")
