"""Parquet tables, generated ranges and ad-hoc SQL over files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from quayside.functions.columns import to_struct_type
from quayside.storage.formats import JSON_OPTIONS, RFC_4180

_DEFAULT_OPTIONS = {"csv": RFC_4180.read_options(), "json": JSON_OPTIONS}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def number_range(spark: SparkSession, n: int, col_name: str = "number") -> DataFrame:
    """Generate the integers from 0 to ``n - 1`` in parallel."""
    return spark.range(n).toDF(col_name)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed config rows, such as rules, in the query plan so that no Python worker is started."""
    schema = to_struct_type(schema)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


@dataclass(frozen=True)
class FileSet:
    """The files backing one table. CSV is parsed as RFC 4180 unless overridden by ``options``."""

    path: str
    file_format: str
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS.get(self.file_format, {}), **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.path, self.file_format, self.schema, **self.read_options()
        )


def query_files(spark: SparkSession, sql: str, **tables: FileSet) -> DataFrame:
    """Run Spark SQL directly on files. Each keyword registers a temp view for this query only."""
    existing_names = [name for name in tables if spark.catalog.tableExists(name)]
    shadowed_views = {
        name: spark.table(name)
        for name in existing_names
        if spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, file_set in tables.items():
            file_set.read(spark).createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view_df in shadowed_views.items():
            view_df.createTempView(name)
