"""Read a directory tree into a DataFrame and write a DataFrame out as a directory tree.

Spark's built-in file listing skips empty files and names that begin with ``.`` or ``_``, and holds
the whole listing in one process. Neither is acceptable for a copy or an audit, so this module
distributes the listing across tasks.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from quayside.operators.joins import union_by_name
from quayside.session import materialize, get_task_slots
from quayside.storage.location import Location
from quayside.storage.task_files import (
    COPY_BUFFER_BYTES,
    for_each_row,
    resolve_filesystem,
    safe_join_path,
)

ENTRIES_PER_TASK = 20_000

# Target total file size per task; the cost of opening a file is counted as one megabyte.
_BYTES_PER_TASK = 1 << 30
_OPEN_COST_BYTES = 1 << 20
_BYTES_PER_BATCH = 32 << 20
_SHARED_FILES = "shared"


def list_files(
    spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return a manifest of all files under ``root``: ``relative_path, size_bytes, modified_at``.

    Each task walks its directories until it has listed ``entries_per_task`` entries and returns
    the unvisited subdirectories, which are repartitioned across the cluster for the next pass. A
    small tree takes one pass and a large one fans out.
    """
    if not Location(spark, root).is_folder():
        raise FileNotFoundError(f"no folder at {root}")
    location = str(Location(spark, root))

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(location)
        queue = deque(
            path for batch in batches for path in batch["relative_path"].to_pylist()
        )
        assigned_remaining = len(queue)
        entry_count = 0
        files = []
        while queue and (assigned_remaining > 0 or entry_count < entries_per_task):
            selector = fs.FileSelector(f"{base_path}/{queue.popleft()}".rstrip("/"))
            assigned_remaining -= 1
            for entry in filesystem.get_file_info(selector):
                entry_count += 1
                relative_path = entry.path[len(base_path) + 1 :]
                if entry.type == fs.FileType.Directory:
                    queue.append(relative_path)
                elif entry.is_file:
                    files.append((relative_path, entry.size, entry.mtime_ns // 1000))
                if len(files) >= entries_per_task:
                    yield _entry_batch(files)
                    files = []
        yield _entry_batch(files + [(directory, None, None) for directory in queue])

    listing_dfs = []
    is_directory = col("size_bytes").isNull()
    pending_dirs_df = spark.range(1, numPartitions=1).select(
        lit("").alias("relative_path")
    )
    while True:
        listing_df = pending_dirs_df.mapInArrow(
            walk_directories,
            "relative_path string, size_bytes bigint, modified_at timestamp_ntz",
        )
        listing_dfs.append(materialize(listing_df, "listing"))
        pending_dirs_df = listing_dfs[-1].filter(is_directory).select("relative_path")
        if pending_dirs_df.isEmpty():
            return union_by_name(listing_dfs).filter(~is_directory)
        pending_dirs_df = pending_dirs_df.repartition(
            get_task_slots(spark), "relative_path"
        )


def _entry_batch(entries: list[tuple]) -> pa.RecordBatch:
    field_types = {
        "relative_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(field_types)))


def repartition_by_size(manifest_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition a manifest based on total file size, rather than the row size Spark would use."""
    total_bytes = (
        manifest_df.agg(F.sum(col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    task_slots = get_task_slots(manifest_df.sparkSession)
    return manifest_df.repartition(
        max(task_slots, total_bytes // _BYTES_PER_TASK), "relative_path", *extra_keys
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory tree into a DataFrame of files, with paths relative to ``root``."""
    location = str(Location(spark, root))

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(location)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with filesystem.open_input_file(
                    safe_join_path(base_path, path)
                ) as source:
                    contents.append(source.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch.slice(end - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    manifest_df = repartition_by_size(list_files(spark, root))
    return manifest_df.select(
        col("relative_path").alias("file_path"), "modified_at"
    ).mapInArrow(
        read_contents, "file_path string, modified_at timestamp_ntz, file_bytes binary"
    )


def checksum_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``relative_path, size_bytes, sha256`` for every file, hashing each in chunks."""
    location = str(Location(spark, root))

    @arrow_udf("string")
    def checksum(paths: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_filesystem(location)
        return pa.array(
            [
                _sha256(filesystem, safe_join_path(base_path, path))
                for path in paths.to_pylist()
            ]
        )

    manifest_df = repartition_by_size(list_files(spark, root))
    return manifest_df.select(
        "relative_path", "size_bytes", checksum("relative_path").alias("sha256")
    )


def _sha256(filesystem: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_file(path) as source:
        while chunk := source.read(min(COPY_BUFFER_BYTES, source.size())):
            digest.update(chunk)
    return digest.hexdigest()


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``root``."""

    def write_partition(rows: Iterator[dict], writer: TreeWriter) -> None:
        for row in rows:
            with writer.new_file(row["file_path"]) as output:
                output.write(row["file_bytes"])

    write_tree(files_df.select("file_path", "file_bytes"), root, write_partition)


class TreeWriter:
    """Writes files atomically under a root directory from within a Spark task."""

    def __init__(self, root: str, staging: str):
        self._store, self._root = resolve_filesystem(root)
        self._partial = f"{resolve_filesystem(staging)[1]}/{uuid.uuid4().hex}/partial"
        self._shared = f"{resolve_filesystem(staging)[1]}/{_SHARED_FILES}"
        self._folders: set[str] = set()

    @contextmanager
    def new_file(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Open an output stream to a staging file that replaces the target file on close."""
        target_path = self._with_parent(safe_join_path(self._root, relative_path))
        with self._store.open_output_stream(
            self._with_parent(self._partial), compression=None
        ) as output:
            yield output
        self._store.move(self._partial, target_path)

    @contextmanager
    def file_range(self, relative_path: str, offset: int) -> Iterator[BinaryIO]:
        """Open an output stream at ``offset`` in a staging file shared by multiple tasks.

        Requires a mounted file system. The file is committed after all tasks have finished.
        """
        staged_path = self._with_parent(safe_join_path(self._shared, relative_path))
        with open(
            os.open(staged_path, os.O_CREAT | os.O_WRONLY, 0o666), "wb"
        ) as output:
            output.seek(offset)
            yield output

    def put_in_place(self, files: Iterator[dict]) -> None:
        """Commit files staged by ``file_range``, skipping any moved by an earlier task attempt."""
        for path in (file["relative_path"] for file in files):
            staged_path = safe_join_path(self._shared, path)
            if os.path.exists(staged_path):
                os.replace(
                    staged_path, self._with_parent(safe_join_path(self._root, path))
                )

    def _with_parent(self, path: str) -> str:
        parent_dir = path.rpartition("/")[0]
        if parent_dir not in self._folders:
            self._store.create_dir(parent_dir)
            self._folders.add(parent_dir)
        return path


def write_tree(
    df: DataFrame,
    root: str,
    write_partition: Callable[[Iterator[dict], TreeWriter], None],
) -> None:
    """Write files under ``root`` by calling ``write_partition`` on each partition of ``df``.

    In-progress files are staged in a sibling directory of ``root``, so a failed task or cancelled
    job never leaves a partial file in the tree. ``root`` must therefore have a parent directory.
    """
    spark = df.sparkSession
    location = Location(spark, root)
    location.make_folder()
    staging = Location(spark, f"{location}.incoming-{uuid.uuid4().hex}")
    create_writer = partial(TreeWriter, str(location), str(staging))
    shared_dir = staging / _SHARED_FILES
    try:
        for_each_row(df, lambda partition: write_partition(partition, create_writer()))
        if shared_dir.exists():
            for_each_row(
                list_files(spark, str(shared_dir)),
                lambda files: create_writer().put_in_place(files),
            )
    finally:
        staging.discard()
