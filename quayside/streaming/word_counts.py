"""Windowed word counts that stay exact no matter how late a message arrives."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import ascii_words
from quayside.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    file_stamp,
    floor_time,
    to_utc_ntz,
    to_epoch_millis,
)
from quayside.operators.partitioning import rebalance_for_write
from quayside.session import scoped_settings
from quayside.sinks.datasets import overwrite_partitions
from quayside.storage.tables import AggregateTable
from quayside.streaming.archives import read_archive
from quayside.streaming.polling import PolledTopic
from quayside.streaming.redeliveries import DedupKey
from quayside.streaming.runtime import StreamRun


def tokenize_words(messages: DataFrame, column: str = "msg_value") -> DataFrame:
    """Return one row per lowercased ``word``. JSON is tokenized as plain text, including keys."""
    return messages.withColumn("word", explode(ascii_words(column))).drop(column)


def windowed_word_count(
    messages: DataFrame, window: timedelta = MINUTE, lateness: str | None = None
) -> DataFrame:
    """Return ``window_start, word, word_count`` over tumbling windows of ``ts``.

    Accepts a batch or streaming DataFrame. ``lateness`` sets a watermark delay, such as
    ``"10 minutes"``: a stream finalizes a window once the watermark passes its end and drops any
    further messages for it. Use ``WordCounts`` to include all late messages.
    """
    events = messages.select(
        timestamp_millis(to_epoch_millis("ts")).alias("sent"), "msg_value"
    )
    if lateness:
        events = events.withWatermark("sent", lateness)
    return (
        tokenize_words(events)
        .groupBy(F.window("sent", f"{window // SECOND} seconds"), "word")
        .agg(count("*").alias("word_count"))
        .select(to_utc_ntz("window.start").alias("window_start"), "word", "word_count")
    )


def count_line() -> Column:
    """Format a word and its count as ``word count: n``."""
    return concat("word", lit(" count: "), col("word_count").cast("string"))


def write_count_lines(counts: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Write a watermarked ``windowed_word_count`` as text, once per finalized window."""

    def write_batch(batch: DataFrame, token: str) -> None:
        lines = batch.select(count_line(), lit(token).alias("batch"))
        overwrite_partitions(lines, path, ["batch"], "text")

    # Enable no-data batches so windows finalized by the last message are written without new input.
    flush_settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    with scoped_settings(counts.sparkSession, flush_settings):
        return run.start(counts, write_batch)


class WordCounts:
    """Windowed word counts, stored as a table in ``path/counts`` and as text in ``path/lines``.

    A watermarked aggregation would drop late messages and delay the last window, while one
    without a watermark would accumulate unbounded state. Instead, each batch appends its counts
    to a table and rewrites the text output only for the affected periods. ``period`` is the time
    span covered by each partition directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = MINUTE,
        period: timedelta = HOUR,
    ):
        self.lines_path = f"{path}/lines"
        self._window, self._period = window, period
        self._table = AggregateTable(
            spark, f"{path}/counts", _sum_word_counts, partition_by=["period"]
        )

    def follow(
        self, messages: DataFrame, run: StreamRun, dedup_key: DedupKey | None = None
    ) -> StreamingQuery:
        """Count words per window of ``ts``, deduplicating messages by ``dedup_key`` if given."""
        self._table.create(
            "window_start timestamp_ntz, word string, word_count bigint, period string"
        )
        if dedup_key is None:
            return run.start(messages.select("ts", "msg_value"), self._add_batch)
        keyed_messages = messages.select(*dedup_key.columns, "ts", "msg_value")
        return run.start_distinct(keyed_messages, self._add_batch, dedup_key)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Return ``window_start, word, word_count``, optionally only for the given partitions."""
        return self._counts_of(periods).drop("period")

    def read_with_lines(self) -> DataFrame:
        """Return each count with its ``count_line`` from the text output, or null if missing."""
        spark = self._table.spark
        text = read_archive(
            spark, self.lines_path, "value string, period string", "text"
        )
        written_lines = text.distinct().withColumn("count_line", col("value"))
        counts = self._table.read().withColumn("value", count_line())
        return counts.join(written_lines, ["period", "value"], "left").drop(
            "period", "value"
        )

    def _counts_of(self, periods: Collection[str] | None) -> DataFrame:
        counts = self._table.read()
        return (
            counts
            if periods is None
            else counts.filter(col("period").isin(list(periods)))
        )

    def _add_batch(self, batch: DataFrame, token: str) -> None:
        period = file_stamp(floor_time("window_start", self._period))
        counts = windowed_word_count(batch, self._window).withColumn("period", period)
        self._table.append(counts, token)
        lines = (
            rebalance_for_write(
                self._counts_of(self._table.last_written_partitions()), ["period"]
            )
            .sortWithinPartitions("period", "window_start", "word")
            .select(count_line().alias("line"), "period")
        )
        overwrite_partitions(lines, self.lines_path, ["period"], "text")


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    total = F.sum("word_count").alias("word_count")
    return counts.groupBy("period", "window_start", "word").agg(total)


def table_to_word_counts(
    df: DataFrame,
    time_column: str,
    topic: PolledTopic,
    counts: WordCounts,
    checkpoint: str,
    payload: Column | None = None,
) -> None:
    """Poll a table into a topic, then update the topic's word counts.

    Both stages checkpoint their progress, so each call processes only new data.
    """
    topic.poll(df, time_column, payload)
    counts.follow(topic.subscribe(), StreamRun(checkpoint))
