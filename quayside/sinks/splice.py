"""Concatenate part files into a single file without decoding their rows."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from quayside.storage.location import Location
from quayside.storage.task_files import (
    COPY_BUFFER_BYTES,
    for_each_row,
    resolve_filesystem,
)


def concat_files(
    spark: SparkSession, first_file: Location, parts: Sequence[Location]
) -> Location:
    """Concatenate ``first_file`` and ``parts`` into a file in the same directory and return it.

    On HDFS the blocks are relinked. On a mounted file system, tasks copy the parts to their
    offsets in parallel, which is safe to retry. Object stores allow one writer per object, so a
    single task streams the bytes; prefer a directory of part files for very large output.
    """
    file_sizes = {file: size for file in (first_file, *parts) if (size := file.size())}
    non_empty_parts = [file for file in file_sizes if file is not first_file]
    if first_file.can_absorb():
        if non_empty_parts:
            first_file.absorb(non_empty_parts)
        return first_file
    target = f"{first_file}.spliced"
    if first_file.is_mounted():
        copy_to_offsets(
            spark, {str(file): size for file, size in file_sizes.items()}, target
        )
    else:
        concat_sequentially(spark, [str(file) for file in file_sizes], target)
    return Location(spark, target)


def copy_to_offsets(
    spark: SparkSession, file_sizes: dict[str, int], target: str
) -> None:
    """Create ``target`` on a mounted file system and copy the parts into it in parallel."""
    target_path = resolve_filesystem(target)[1]
    with open(target_path, "xb") as target_file:
        target_file.truncate(sum(file_sizes.values()))

    def copy_parts(parts: Iterator[dict]) -> None:
        with open(target_path, "r+b") as output:
            for part in parts:
                output.seek(part["offset"])
                with open(resolve_filesystem(part["path"])[1], "rb") as source:
                    shutil.copyfileobj(source, output, COPY_BUFFER_BYTES)

    part_offsets = pa.table(
        {"path": list(file_sizes), "offset": [0, *accumulate(file_sizes.values())][:-1]}
    )
    for_each_row(spark.createDataFrame(part_offsets), copy_parts)


def concat_sequentially(spark: SparkSession, parts: list[str], target: str) -> None:
    """Concatenate ``parts`` into ``target`` in one task, for stores without random writes."""

    def stream_parts(_: Iterator[dict]) -> None:
        fs, target_path = resolve_filesystem(target)
        with fs.open_output_stream(target_path, compression=None) as output:
            for part in parts:
                with fs.open_input_file(resolve_filesystem(part)[1]) as source:
                    shutil.copyfileobj(source, output, COPY_BUFFER_BYTES)

    for_each_row(spark.range(1, numPartitions=1), stream_parts)
