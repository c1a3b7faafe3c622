"""SparkSession configuration and the shared directory for intermediate job data."""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.storage.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
REPEATED_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

_logger = logging.getLogger(__name__)

_DEFAULT_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    REPEATED_JSON_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("quayside")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def enable_json(spark: SparkSession) -> None:
    """Configure JSON parsing on a session that was not created by ``build_session``.

    Allows duplicate keys in a JSON object, which Spark would otherwise treat as malformed.
    """
    spark.conf.set(REPEATED_JSON_KEYS_SETTING, "true")


def limit_read_buffers(spark: SparkSession) -> None:
    """Limit off-heap buffer usage for jobs that repeatedly read large Parquet tables.

    On a mounted file system, each thread doing vectored reads retains an off-heap buffer the size
    of the column chunk. These add up to hundreds of megabytes per executor, so vectored reads are
    disabled if the shared directory is mounted. Object stores benefit from vectored reads and are
    unaffected, as are sessions that set the option explicitly. The setting is not restored
    afterwards because DataFrames are evaluated lazily.
    """
    hadoop_value = spark._jsc.hadoopConfiguration().get(VECTORED_READS_SETTING)
    is_configured = spark.conf.get(VECTORED_READS_SETTING, hadoop_value) is not None
    if not is_configured and Location(spark, get_shared_dir(spark)).is_mounted():
        spark.conf.set(VECTORED_READS_SETTING, "false")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the target parallelism, allowing for dynamic allocation that has not scaled up yet."""
    sc = spark.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per slot instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_slots(spark)
        )
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that
    is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, and log it so it can be found later."""
    path = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _logger.info("%s: %s", label, path)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    return _write_and_reload(df, new_work_dir(df.sparkSession, label))


class IterationMaterializer:
    """Materializes each iteration of an algorithm, retaining only the latest iteration's files."""

    def __init__(self, label: str):
        self._label = label
        self._latest: Location | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration, which ``df`` may read from."""
        path = new_work_dir(df.sparkSession, self._label)
        materialized = _write_and_reload(df, path)
        self.discard()
        self._latest = Location(df.sparkSession, path)
        return materialized

    def discard(self) -> None:
        """Delete the latest iteration's files. Call only when they are no longer needed."""
        if self._latest:
            self._latest.discard()
        self._latest = None


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
