"""Writers for Parquet and partitioned datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.session import scoped_settings

# Per-directory overhead outweighs writing a few rows, so use every task slot even for small writes.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet dataset and read it back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options,
) -> None:
    """Write a dataset partitioned by the ``partition_by`` columns, if any."""
    with scoped_settings(
        df.sparkSession, _PARALLEL_WRITE_SETTINGS if partition_by else {}
    ):
        df.write.save(path, file_format, partitionBy=list(partition_by), **options)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options,
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    overwrite_options = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
    write_partitioned(
        df, path, partition_by, file_format, **overwrite_options, **options
    )
