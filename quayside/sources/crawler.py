"""Discover tables in a tree of CSV files laid out as ``ROOT/TABLE/PARTITION/*.csv``."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from quayside.functions.headers import distinct_names
from quayside.functions.numbers import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    exact_integer,
    is_full_match,
)
from quayside.functions.paths import folder_at_depth, relative_to
from quayside.functions.text import clean_text, empty_to_null
from quayside.operators.partitioning import rebalance_for_write
from quayside.session import materialize
from quayside.sources.catalog import register_table
from quayside.sources.delimited import cell_by_header, parse_csv_records
from quayside.sources.files import under
from quayside.sources.tables import FileSet
from quayside.storage.commits import CommitLog

PARTITION_COLUMN = "partition_0"


def infer_columns(files: DataFrame, root: str) -> DataFrame:
    """Infer the narrowest type that fits all values, one row per ``table_name, column_name``.

    Also returns ``value_count``, ``partition_count`` (partitions containing the column) and the
    column's lowest ``position`` in any header. Columns are matched across files by header name,
    and all data is scanned without sampling.
    """
    cell = col("cell")
    partition_stats = (
        _explode_cells(files, root)
        .groupBy("table_name", "column_name", PARTITION_COLUMN)
        .agg(
            F.min("position").alias("position"),
            count(cell).alias("values"),
            count(exact_integer(cell)).alias("integers"),
            count_if(is_full_match(cell, DECIMAL_PATTERN)).alias("decimals"),
        )
    )
    value_count = F.sum("values")
    column_type = (
        when(value_count == 0, "string")
        .when(F.sum("integers") == value_count, "bigint")
        .when(F.sum("decimals") == value_count, "double")
        .otherwise("string")
    )
    return partition_stats.groupBy("table_name", "column_name").agg(
        column_type.alias("column_type"),
        value_count.alias("value_count"),
        count("*").alias("partition_count"),
        F.min("position").alias("position"),
    )


def crawl(
    files: DataFrame, root: str, warehouse: str, name_prefix: str = ""
) -> DataFrame:
    """Infer each table's schema, write the table as Parquet under ``warehouse`` and register it.

    Subdirectories become the partition column ``partition_0``. ``name_prefix`` may include a
    database, e.g. ``"raw."``. Recrawling publishes a new version and points the same catalog
    entry at it. Returns the column metadata from ``infer_columns``.
    """
    spark = files.sparkSession
    column_metadata = materialize(infer_columns(files, root), "crawled-columns")
    for table, column_types in _collect_schemas(column_metadata).items():
        df = _build_typed_table(files, root, table, column_types, lambda cell: cell)
        name = to_catalog_table_name(table)
        with CommitLog(spark, f"{warehouse}/{name}").publishing(
            replace_from=1
        ) as output_dir:
            rebalanced = rebalance_for_write(df, [PARTITION_COLUMN])
            rebalanced.write.parquet(output_dir, partitionBy=PARTITION_COLUMN)
        register_table(
            spark,
            name_prefix + name,
            FileSet(output_dir, "parquet", df.schema),
            [PARTITION_COLUMN],
        )
    return column_metadata


def to_catalog_table_name(dir_name: str) -> str:
    """Sanitize a directory name into a valid table name, appending a hash if it had to change."""
    sanitized = re.sub("[^a-z0-9_]", "_", dir_name.lower())[:100]
    return (
        sanitized
        if sanitized == dir_name
        else f"{sanitized}_{hashlib.sha256(dir_name.encode()).hexdigest()[:8]}"
    )


def digit_profile(files: DataFrame, root: str) -> DataFrame:
    """Count digit-only and other text values per table and column, after cleaning.

    ``is_integer`` flags columns containing only digits; ``min_value`` and ``max_value`` are
    populated for those columns.
    """
    cleaned = _explode_cells(files, root).withColumn("cell", _clean_cell(col("cell")))
    digit_count = count("number")
    text_count = count("cell") - count("number")
    is_integer = (digit_count > 0) & (text_count == 0)
    return (
        cleaned.withColumn("number", exact_integer("cell", DIGITS_PATTERN))
        .groupBy("table_name", "column_name")
        .agg(
            digit_count.alias("digit_count"),
            text_count.alias("text_count"),
            is_integer.alias("is_integer"),
            when(is_integer, F.min("number")).alias("min_value"),
            when(is_integer, F.max("number")).alias("max_value"),
            F.min("position").alias("position"),
        )
    )


def coerce_tables(
    files: DataFrame, root: str, profile: DataFrame
) -> dict[str, DataFrame]:
    """Return each table with cleaned values and ``profile``'s integer columns cast to bigint."""
    column_type = when(col("is_integer"), "bigint").otherwise("string")
    schemas = _collect_schemas(profile.withColumn("column_type", column_type))
    return {
        table: _build_typed_table(files, root, table, column_types, _clean_cell)
        for table, column_types in schemas.items()
    }


def _clean_cell(cell: Column) -> Column:
    return empty_to_null(clean_text(cell))


def _filter_table_files(files: DataFrame, root: str) -> DataFrame:
    return under(files, f"{root}/").filter(
        is_full_match(relative_to("file_path", f"{root}/"), r"[^/]+/[^/]+/[^/]*\.csv")
    )


def _folder(root: str, depth: int) -> Column:
    return folder_at_depth(relative_to("file_path", f"{root}/"), depth)


def _explode_cells(files: DataFrame, root: str) -> DataFrame:
    """Explode records into one row per cell. A header-only file yields one null per column."""
    records = parse_csv_records(
        _filter_table_files(files, root), keep_empty=True
    ).withColumns({"table_name": _folder(root, 0), PARTITION_COLUMN: _folder(root, 1)})
    named_cells = arrays_zip("header", coalesce("cells", array()).alias("cells"))
    return (
        records.select("table_name", PARTITION_COLUMN, posexplode(named_cells))
        .select(
            "table_name",
            PARTITION_COLUMN,
            col("pos").alias("position"),
            col("col.header").alias("column_name"),
            empty_to_null("col.cells").alias("cell"),
        )
        .filter(col("column_name").isNotNull())
    )


def _collect_schemas(column_metadata: DataFrame) -> dict[str, dict[str, str]]:
    """Collect column types by table to the driver. This metadata does not grow with row count."""
    metadata_rows = column_metadata.select(
        "table_name", "position", "column_name", "column_type"
    ).collect()
    schemas: dict[str, dict[str, str]] = defaultdict(dict)
    for table, _, column, column_type in sorted(metadata_rows):
        schemas[table][column] = column_type
    return schemas


def _build_typed_table(
    files: DataFrame,
    root: str,
    table: str,
    column_types: dict[str, str],
    preprocess: Callable[[Column], Column],
) -> DataFrame:
    records = parse_csv_records(
        under(_filter_table_files(files, root), f"{root}/{table}/")
    )
    _, *names = distinct_names(
        [PARTITION_COLUMN, *(header or "unnamed" for header in column_types)]
    )
    columns = [
        preprocess(cell_by_header(header)).cast(column_type).alias(name)
        for name, (header, column_type) in zip(names, column_types.items())
    ]
    return records.select(*columns, _folder(root, 1).alias(PARTITION_COLUMN))
