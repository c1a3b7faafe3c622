"""Reports over manifests: tables with one ``relative_path`` and ``size_bytes`` per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, when

from quayside.functions.paths import (
    file_name,
    folder_at_depth,
    parent_folder,
    relative_to,
)
from quayside.functions.times import SECOND, floor_time
from quayside.sources.files import under

TOTAL_FOLDER = "*"


def build_manifest(files: DataFrame, prefix: str = "") -> DataFrame:
    """Build a manifest with ``sha256`` checksums from the file table rows under ``prefix``."""
    return under(files, prefix).select(
        relative_to("file_path", prefix).alias("relative_path"),
        length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
    )


def file_listing(manifest: DataFrame) -> DataFrame:
    """List files with their ``folder`` and ``file_name``, truncating ``modified_at`` to seconds."""
    return manifest.select(
        "relative_path",
        parent_folder("relative_path").alias("folder"),
        file_name("relative_path").alias("file_name"),
        "size_bytes",
        floor_time("modified_at", SECOND).alias("modified_at"),
    )


def count_files(manifest: DataFrame) -> DataFrame:
    """Return the non-recursive ``file_count`` per ``folder``, plus a total row labeled ``*``."""
    folder_counts = manifest.groupBy(
        parent_folder("relative_path").alias("folder")
    ).agg(count("*").alias("file_count"))
    total = folder_counts.agg(lit(TOTAL_FOLDER), coalesce(F.sum("file_count"), lit(0)))
    return folder_counts.union(total)


def directory_sizes(manifest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the recursive ``total_bytes`` and ``file_count`` for each ``top_folder``.

    Files directly in the root are grouped under an empty string. ``by`` adds grouping columns.
    """
    return manifest.groupBy(
        *by, folder_at_depth("relative_path", 0).alias("top_folder")
    ).agg(F.sum("size_bytes").alias("total_bytes"), count("*").alias("file_count"))


def compare_manifests(
    source: DataFrame, target: DataFrame, by_content: bool = False
) -> DataFrame:
    """Return ``relative_path, verdict, source_bytes, target_bytes`` for files in either manifest.

    The verdict is ``missing``, ``extra``, ``size_differs``, ``content_differs`` or ``same``.
    Content is compared only if ``by_content`` is set, using the manifests' ``sha256`` column to
    avoid shuffling file contents.
    """

    def select_with_prefix(manifest: DataFrame, prefix: str) -> DataFrame:
        checksum = col("sha256") if by_content else lit("")
        return manifest.select(
            "relative_path",
            col("size_bytes").alias(f"{prefix}_bytes"),
            checksum.alias(f"{prefix}_hash"),
        )

    verdict = (
        when(col("target_bytes").isNull(), "missing")
        .when(col("source_bytes").isNull(), "extra")
        .when(col("source_bytes") != col("target_bytes"), "size_differs")
        .when(col("source_hash") != col("target_hash"), "content_differs")
        .otherwise("same")
    )
    joined = select_with_prefix(source, "source").join(
        select_with_prefix(target, "target"), "relative_path", "full"
    )
    return joined.select(
        "relative_path", verdict.alias("verdict"), "source_bytes", "target_bytes"
    )
