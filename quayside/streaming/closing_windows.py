"""Word counts emitted once per window, after the allowed lateness, and never updated."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import MINUTE, utc_literal
from quayside.operators.joins import union_by_name
from quayside.sinks.datasets import overwrite_partitions
from quayside.storage.tables import StoredTable
from quayside.streaming.logs import (
    LINE_DEDUP_KEY,
    LINE_ID_COLUMNS,
    SLICE_ALLOWED_LATENESS,
    with_slices,
)
from quayside.streaming.runtime import StreamRun
from quayside.streaming.word_counts import count_line, tokenize_words

_COUNTS_SCHEMA = "window_start timestamp_ntz, word string, word_count bigint"


class WindowedLogWordCounter:
    """Counts words in log lines by event-time (``ts``) window, storing results under ``path``.

    A window closes once any line arrives more than ``allowed_lateness`` after its end. Its counts
    are then written to a table and as text to ``path/lines``. Late lines are stored separately.

    Spark's watermark would track ``ts`` rather than arrival time, lag by one batch and drop late
    lines. State is instead kept in a small table: the open windows, the windows closed by the last
    step, and a sentinel row with a null word holding the watermark where open windows begin.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size: timedelta = MINUTE,
        allowed_lateness: timedelta = SLICE_ALLOWED_LATENESS,
    ):
        self.lines_path = f"{path}/lines"
        self._size, self._wait = size, allowed_lateness
        self._state = StoredTable(spark, f"{path}/state")
        self._emitted = StoredTable(spark, f"{path}/emitted")
        self._late = StoredTable(spark, f"{path}/late")

    def follow(self, lines_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Count words in deduplicated lines. Batching has no effect on input in arrival order."""
        projected_df = lines_df.select(*LINE_ID_COLUMNS, "message", "ts", "arrived_at")
        sliced_df = with_slices(projected_df, self._size, self._wait)
        windowed_df = sliced_df.withColumnRenamed("slice_start", "window_start")
        self._state.create(_COUNTS_SCHEMA)
        self._emitted.create(_COUNTS_SCHEMA)
        self._late.create(windowed_df.drop("is_late").schema)
        self._emit()
        return run.start_distinct(windowed_df, self._add_batch, LINE_DEDUP_KEY)

    def finish(self) -> None:
        """Close and emit all remaining open windows once the input has ended."""
        last_window_start = self._open_counts().agg(F.max("window_start")).first()[0]
        if last_window_start:
            self._advance(
                self._open_counts(), last_window_start + self._size, token=None
            )
        self._emit()

    def emitted(self) -> DataFrame:
        """Return ``window_start, word, word_count`` for closed windows."""
        return self._emitted.read()

    def late_lines(self) -> DataFrame:
        return self._late.read()

    def accounts(self) -> DataFrame:
        """Return the emitted ``word_count`` and the excluded ``late_count`` per window and word."""
        late_df = _word_occurrences(self.late_lines()).withColumnRenamed(
            "word_count", "late_count"
        )
        aggs = [
            zeroifnull(F.sum(name)).alias(name) for name in ("word_count", "late_count")
        ]
        return (
            union_by_name([self.emitted(), late_df])
            .groupBy("window_start", "word")
            .agg(*aggs)
        )

    def _add_batch(self, batch_df: DataFrame, token: str) -> None:
        latest_arrival = batch_df.agg(F.max("arrived_at")).first()[0]
        watermark = self._open_from()
        if latest_arrival:
            is_late = col("is_late") | (col("window_start") < utc_literal(watermark))
            self._late.append(batch_df.filter(is_late).drop("is_late"), token)
            counts_df = _word_occurrences(batch_df.filter(~is_late)).union(
                self._open_counts()
            )
            self._advance(
                counts_df,
                max(watermark, latest_arrival - self._size - self._wait),
                token,
            )
            self._emit()

    def _advance(
        self, counts_df: DataFrame, watermark: datetime, token: str | None
    ) -> None:
        totals_df = counts_df.groupBy("window_start", "word").agg(
            F.sum("word_count").alias("word_count")
        )
        sentinel_df = counts_df.sparkSession.range(1).select(
            utc_literal(watermark), lit(None), lit(None)
        )
        self._state.replace(totals_df.union(sentinel_df), token)

    def _emit(self) -> None:
        """Write the windows closed by the latest state version, unless already emitted."""
        state_version = str(self._state.commits.latest_version())
        if self._state.exists() and not self._emitted.commits.has(state_version):
            closed_df = self._state.read().filter(self._is_closed())
            text_df = closed_df.select(count_line(), lit(state_version).alias("step"))
            overwrite_partitions(text_df, self.lines_path, ["step"], "text")
            self._emitted.append(closed_df, state_version)

    def _open_from(self) -> datetime:
        sentinel_df = self._state.read().filter(col("word").isNull())
        return sentinel_df.agg(F.max("window_start")).first()[0] or datetime.min

    def _open_counts(self) -> DataFrame:
        return self._state.read().dropna().filter(~self._is_closed())

    def _is_closed(self) -> Column:
        return col("window_start") < utc_literal(self._open_from())


def _word_occurrences(lines_df: DataFrame) -> DataFrame:
    words_df = tokenize_words(lines_df.select("window_start", "message"), "message")
    return words_df.withColumn("word_count", lit(1))
