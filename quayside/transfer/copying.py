"""Distributed copying of directory trees, within or across file systems.

Only manifests are joined and shuffled. Tasks stream file contents directly from source to target
in blocks, so files may be of any size. On a mounted target file system, large files are split into
byte ranges and copied in parallel; HDFS and object stores allow only one writer per file.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

from quayside.errors import VerificationError
from quayside.functions.numbers import is_full_match
from quayside.operators.joins import union_by_name
from quayside.storage.location import Location
from quayside.storage.task_files import (
    COPY_BUFFER_BYTES,
    resolve_filesystem,
    safe_join_path,
)
from quayside.transfer.manifests import compare_manifests, directory_sizes
from quayside.transfer.trees import (
    TreeWriter,
    checksum_files,
    list_files,
    repartition_by_size,
    write_tree,
)

RANGE_BYTES = 128 << 20


def copy_files(
    spark: SparkSession,
    source: str,
    target: str,
    update: bool = True,
    exclude: str | None = None,
) -> DataFrame:
    """Copy a directory recursively and return each target file's ``relative_path`` and ``outcome``.

    The outcome is ``copied``, ``replaced``, ``skipped`` or ``extra``. With ``update``, files that
    already exist in the target with the same size are skipped, so an interrupted copy resumes and
    rerunning a completed one copies nothing. ``exclude`` is a glob over relative paths, such as
    ``*.pyc``, in which ``*`` also matches slashes. Files are never deleted.
    """
    manifest = list_files(spark, source)
    if exclude:
        manifest = manifest.filter(~_matches_glob("relative_path", exclude))
    return _copy_manifest_files(manifest, source, target, update)


def migrate_files(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Copy a directory tree through ``locations``, an ordered mapping of names to root paths.

    Each hop copies from the previous location and is verified by path and size against a fresh
    listing before the next starts. Returns ``file_count`` and ``total_bytes`` per ``location``
    and ``top_folder``.
    """
    (first_name, source), *hops = locations.items()
    expected = list_files(spark, source)
    manifests = [expected.withColumn("location", lit(first_name))]
    for name, target in hops:
        _copy_manifest_files(expected, source, target, update=True)
        actual = list_files(spark, target)
        mismatch = (
            compare_manifests(expected, actual)
            .filter(~col("verdict").isin("same", "extra"))
            .first()
        )
        if mismatch:
            raise VerificationError(
                f"{mismatch.relative_path} in {name}: {mismatch.verdict}"
            )
        manifests.append(actual.withColumn("location", lit(name)))
        source = target
    sizes = directory_sizes(union_by_name(manifests), by=["location"])
    return sizes.select("location", "top_folder", "file_count", "total_bytes")


def verify_copy(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compare two directory trees by checksum to detect corruption even when file sizes match."""
    manifests = [checksum_files(spark, root) for root in (source, target)]
    return compare_manifests(*manifests, by_content=True)


def _copy_manifest_files(
    manifest: DataFrame, source: str, target: str, update: bool
) -> DataFrame:
    spark = manifest.sparkSession
    verdict = col("verdict")
    outcome = (
        when(verdict == "missing", "copied")
        .when(verdict == "extra", "extra")
        .when((verdict == "same") & lit(update), "skipped")
        .otherwise("replaced")
    )
    Location(spark, target).make_folder()
    plan = compare_manifests(manifest, list_files(spark, target)).select(
        "relative_path",
        outcome.alias("outcome"),
        col("source_bytes").alias("size_bytes"),
    )
    _copy_bytes(plan.filter(col("outcome").isin("copied", "replaced")), source, target)
    return plan.select("relative_path", "outcome")


def _copy_bytes(files: DataFrame, source: str, target: str) -> None:
    spark = files.sparkSession
    size = col("size_bytes")
    source_uri = str(Location(spark, source))
    chunk_size = lit(RANGE_BYTES) if Location(spark, target).is_mounted() else size + 1
    ranges = files.select(
        "relative_path",
        size,
        (size <= chunk_size).alias("is_whole"),
        explode(sequence(lit(0), greatest(size - 1, lit(0)), chunk_size)).alias(
            "offset"
        ),
    ).withColumn("size_bytes", least(chunk_size, size - col("offset")))

    def copy_chunks(chunks: Iterator[dict], writer: TreeWriter) -> None:
        fs, base_path = resolve_filesystem(source_uri)
        for chunk in chunks:
            path = chunk["relative_path"]
            offset = chunk["offset"]
            length = chunk["size_bytes"]
            output = (
                writer.new_file(path)
                if chunk["is_whole"]
                else writer.file_range(path, offset)
            )
            with fs.open_input_file(
                safe_join_path(base_path, path)
            ) as src, output as dst:
                buffer_size = min(COPY_BUFFER_BYTES, length + 1)
                shutil.copyfileobj(src.get_stream(offset, length), dst, buffer_size)

    write_tree(repartition_by_size(ranges, "offset"), target, copy_chunks)


def _matches_glob(path: str, glob: str) -> Column:
    wildcards = {"*": ".*", "?": "."}
    return is_full_match(
        path, "(?s)" + "".join(wildcards.get(c) or re.escape(c) for c in glob)
    )
