"""Tail log files that are still being written."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from quayside.functions.text import decode_utf8
from quayside.session import materialize
from quayside.storage.location import Location
from quayside.storage.tables import KeyedTable, StoredTable
from quayside.storage.task_files import resolve_filesystem, safe_join_path
from quayside.transfer.trees import list_files, repartition_by_size

RANGE_BYTES = 16 << 20

_LINES_SCHEMA = "log_file string, byte_offset bigint, end_offset bigint, line binary"
_READ_AHEAD_BYTES = 64 << 10


class LogFollower:
    """Tails all files under ``root``, regardless of name, and stores their lines at ``path``.

    A line is ingested only once it is terminated by LF. A file shorter than its saved offset is
    treated as truncated by log rotation and is re-read from the beginning.
    """

    def __init__(
        self, spark: SparkSession, root: str, path: str, range_bytes: int = RANGE_BYTES
    ):
        self._spark = spark
        self._root = str(Location(spark, root))
        self._range_bytes = range_bytes
        self._lines = StoredTable(spark, f"{path}/lines")
        self._positions = KeyedTable(spark, f"{path}/positions", ["log_file"])

    def catch_up(self, tag: Column | str) -> None:
        """Ingest the lines completed since the previous pass and checkpoint each file's offset.

        ``tag`` is a string literal or an expression over ``log_file``. Offsets are derived from
        the stored lines, so a failure between the two writes causes no data loss or duplicates.
        """
        self._positions.create("log_file string, position bigint")
        pass_no = self._positions.commits.latest_version() + 1
        changed_files_df = materialize(self._grown_files(), "grown-logs")
        lines_df = self._new_lines(changed_files_df).select(
            "log_file",
            "byte_offset",
            "end_offset",
            lit(pass_no).alias("pass_no"),
            lit(tag).alias("log_tag"),
            decode_utf8("line").alias("message"),
        )
        self._lines.append(lines_df, token=f"pass-{pass_no}")
        stored_df = self._lines.read().filter(col("pass_no") == pass_no)
        end_offsets_df = stored_df.select("log_file", "end_offset")
        offsets_df = changed_files_df.select("log_file", "position").union(
            end_offsets_df
        )
        self._positions.append(
            offsets_df.groupBy("log_file").agg(F.max("position").alias("position"))
        )

    def read(self) -> DataFrame:
        """Return ``log_file, byte_offset, pass_no, log_tag, message`` for all ingested lines."""
        return self._lines.read().drop("end_offset")

    def _grown_files(self) -> DataFrame:
        size = col("size_bytes")
        offset = zeroifnull("position")
        return (
            list_files(self._spark, self._root)
            .withColumnRenamed("relative_path", "log_file")
            .join(self._positions.read(), "log_file", "left")
            .filter(size != offset)
            .select(
                "log_file",
                size,
                when(offset < size, offset).otherwise(0).alias("position"),
            )
        )

    def _new_lines(self, changed_files_df: DataFrame) -> DataFrame:
        """Read appended data in byte ranges so a high-volume file is split across tasks."""
        size, start = col("size_bytes"), col("start")
        range_starts = sequence(
            "position", size - 1, lit(self._range_bytes).cast("bigint")
        )
        ranges_df = (
            changed_files_df.filter(size > 0)
            .withColumn("start", explode(range_starts))
            .select(
                col("log_file").alias("relative_path"),
                start,
                least(size - start, lit(self._range_bytes)).alias("size_bytes"),
                size.alias("file_size"),
            )
        )
        return repartition_by_size(ranges_df, "start").mapInArrow(
            partial(_read_ranges, self._root), _LINES_SCHEMA
        )


def _read_ranges(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        path = byte_range["relative_path"]
        start = byte_range["start"]
        stop = start + byte_range["size_bytes"]
        with filesystem.open_input_file(safe_join_path(base_path, path)) as file:
            first_offset, lines = _read_lines_in_range(
                file, start, stop, byte_range["file_size"]
            )
        if lines:
            offsets = np.cumsum([first_offset, *(len(line) + 1 for line in lines)])
            columns = [pa.repeat(path, len(lines)), offsets[:-1], offsets[1:], lines]
            yield pa.record_batch(
                columns, ["log_file", "byte_offset", "end_offset", "line"]
            )


def _read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int, size: int
) -> tuple[int, list[bytes]]:
    """Read the lines that begin in ``[start, stop)`` and end within the first ``size`` bytes.

    Returns the byte offset of the first line and the list of lines.
    """
    data = (
        file.read_at(stop - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(stop, 0)
    )
    skipped_bytes, _, data = data.partition(b"\n")
    chunks = [data]
    while chunks[-1] and not chunks[-1].endswith(b"\n") and stop < size:
        chunk, newline, _ = file.read_at(
            min(_READ_AHEAD_BYTES, size - stop), stop
        ).partition(b"\n")
        chunks.append(chunk + newline)
        stop += len(chunks[-1])
    return start + len(skipped_bytes), b"".join(chunks).split(b"\n")[:-1]
