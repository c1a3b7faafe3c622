"""File access from inside tasks, where the JVM's file systems are out of reach."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

COPY_BUFFER_BYTES = 8 << 20

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and the path within it for an absolute path with a scheme."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", location
    ).groups()
    path = path.rstrip("/")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    store, bucket = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return store, bucket.rstrip("/") + path


def safe_join_path(root: str, relative_path: str) -> str:
    """``root/relative_path``, refusing a path from the data that would lead out of ``root``."""
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"not a plain relative path: {relative_path!r}")
    return f"{root}/{relative_path}"


def for_each_row(rows: DataFrame, action: Callable[[Iterator[dict]], None]) -> None:
    """Run ``action`` on the rows of each partition, fed by Arrow. It must be safe to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        action(row for batch in batches for row in batch.to_pylist())
        return iter(())

    rows.mapInArrow(run, "nothing int").write.save(format="noop", mode="append")
