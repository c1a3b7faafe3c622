"""Application log processing: tailing, routing by tag, time slicing, ingestion and counting.

Collected lines have the columns ``log_file, line_no, log_tag, message, ts, arrived_at``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import ColumnOrName
from quayside.functions.numbers import is_full_match
from quayside.functions.times import MINUTE, file_stamp, floor_time
from quayside.session import cached
from quayside.storage.location import Location
from quayside.storage.tables import StoredTable
from quayside.streaming.archives import archive_stream
from quayside.streaming.redeliveries import DedupKey
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import file_stream
from quayside.transfer.trees import list_files

LINE_ID_COLUMNS = ("log_file", "line_no")
LINE_DEDUP_KEY = DedupKey(LINE_ID_COLUMNS)
SLICE_ALLOWED_LATENESS = timedelta(seconds=10)
ARCHIVED_LINE_SCHEMA = (
    "log_file string, line_no bigint, archive_day date, slice_start timestamp_ntz, "
    "log_tag string, message string, is_late boolean"
)
UNPARSED = "(unparsed)"

_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(?://[^/]*)?"
_HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*+(?!=))"
_LOG_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream each line of text as ``log_file`` (relative to ``root``) and ``message``.

    Each file is read once, from the beginning, when it appears. Use this for directories of
    rotated logs; use ``following.LogFollower`` for files that are still being written.
    """
    root_length = len(
        re.sub(_SCHEME_AND_HOST_PATTERN, "", str(Location(spark, root))).rstrip("/")
    )
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    lines = file_stream(spark).text(root, recursiveFileLookup=True)
    return lines.select(
        substr(path, lit(root_length + 2)).alias("log_file"),
        col("value").alias("message"),
    )


def tail_logs(
    root: str, tag: Column | str, table: StoredTable, run: StreamRun
) -> StreamingQuery:
    """Append the raw lines of the files under ``root`` to ``table``, adding a ``log_tag``.

    ``tag`` is a string literal or an expression over ``log_file``. Spark's file source skips
    names starting with ``_`` or ``.``, so the job fails if it finds a log with such a name.
    """
    lines = read_log_files(table.spark, root).withColumn("log_tag", lit(tag))
    table.create(lines.schema)

    def write_batch(batch: DataFrame, token: str) -> None:
        if run.every:
            _check_no_hidden_logs(table.spark, root)
        table.append(batch, token)

    _check_no_hidden_logs(table.spark, root)
    return run.start(lines, write_batch)


def _check_no_hidden_logs(spark: SparkSession, root: str) -> None:
    path = col("relative_path")
    may_be_log = (col("size_bytes") > 0) & ~path.endswith(".crc")
    hidden = (
        list_files(spark, root)
        .filter(may_be_log & path.rlike(_HIDDEN_PATH_PATTERN))
        .first()
    )
    if hidden:
        raise ValueError(
            f"a stream would skip {hidden.relative_path}; use a LogFollower"
        )


def tag_matches(tag: ColumnOrName, pattern: str) -> Column:
    """Match a dot-separated tag, where ``*`` matches one part and ``**`` matches zero or more."""
    wildcards = {"*": r"\.[^.]*", "**": r"(?:\..*)?"}
    regex = "".join(
        wildcards.get(part, re.escape(f".{part}")) for part in pattern.split(".")
    )
    return is_full_match(concat(lit("."), tag), f"(?s){regex}")


def with_slices(
    lines: DataFrame,
    duration: timedelta = MINUTE,
    lateness: timedelta = SLICE_ALLOWED_LATENESS,
) -> DataFrame:
    """Add ``slice_start`` and ``is_late`` (arrived more than ``lateness`` after the slice end)."""
    return lines.withColumn("slice_start", floor_time("ts", duration)).withColumn(
        "is_late", col("arrived_at") > col("slice_start") + (duration + lateness)
    )


def archive_log_slices(
    lines: DataFrame,
    path: str,
    run: StreamRun,
    tag_pattern: str = "log.**",
    duration: timedelta = MINUTE,
    lateness: timedelta = SLICE_ALLOWED_LATENESS,
) -> StreamingQuery:
    """Archive deduplicated lines with a matching tag by day and time slice, flagging late ones."""
    matching_lines = lines.filter(tag_matches("log_tag", tag_pattern))
    records = with_slices(matching_lines, duration, lateness).withColumns(
        {
            "archive_day": col("slice_start").cast("date"),
            "slice": file_stamp("slice_start"),
        }
    )
    return archive_stream(records, LINE_DEDUP_KEY, path, ["archive_day", "slice"], run)


def ingest_lines(
    lines: DataFrame, sinks: Sequence[StoredTable], run: StreamRun
) -> StreamingQuery:
    """Write each line exactly once to every sink as ``log_file, line_no, message, ingested_at``.

    Each sink tracks its committed batches. If the job stops between two sinks, the replay writes
    only to those that are missing the batch.
    """
    documents = lines.select(
        *LINE_ID_COLUMNS, "message", col("arrived_at").alias("ingested_at"), "ts"
    )
    for sink in sinks:
        sink.create(documents.drop("ts").schema)

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch.drop("ts")) as cached_batch:
            for sink in sinks:
                sink.append(cached_batch, token)

    return run.start_distinct(documents, write_batch, LINE_DEDUP_KEY)


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Return deduplicated ``line_count`` and ``late_count`` per minute, logger and level.

    Lines that do not match ``time - logger - level - text`` are counted under ``(unparsed)``.
    """
    fields = col("pieces")
    is_well_formed = (size(fields) == 4) & is_full_match(
        get(fields, 0), _LOG_TIMESTAMP_PATTERN
    )
    parsed = (
        with_slices(lines)
        .withColumn("pieces", split("message", " - ", 4))
        .select(
            *LINE_ID_COLUMNS,
            "slice_start",
            "is_late",
            when(is_well_formed, get(fields, 1)).otherwise(UNPARSED).alias("logger"),
            when(is_well_formed, get(fields, 2)).otherwise(UNPARSED).alias("log_level"),
        )
    )
    return (
        parsed.distinct()
        .groupBy("slice_start", "logger", "log_level")
        .agg(count("*").alias("line_count"), count_if("is_late").alias("late_count"))
    )
