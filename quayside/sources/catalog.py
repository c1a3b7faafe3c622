"""Register and read external catalog tables over existing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.delimited import read_csv
from quayside.sources.tables import FileSet
from quayside.storage.formats import RFC_4180, CsvDialect
from quayside.storage.location import Location


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table, specified as ``table`` or ``database.table``."""
    return spark.table(_quote_table_name(table))


def register_table(
    spark: SparkSession, table: str, files: FileSet, partition_by: Sequence[str] = ()
) -> None:
    """Create or replace an external table over ``files``.

    Raises ``ValueError`` if a managed table or view has that name, as dropping it would lose data.
    """
    quoted_name = _quote_table_name(table)
    if spark.catalog.tableExists(quoted_name):
        if spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {quoted_name}")
    schema = (
        files.schema
        if isinstance(files.schema, StructType)
        else files.read(spark).schema
    )
    options = {**files.read_options(), "path": str(Location(spark, files.path))}
    options_sql = ", ".join(
        f"{_quote_literal(key)} {_quote_literal(value)}"
        for key, value in options.items()
    )
    statement = (
        f"CREATE TABLE {quoted_name} ({schema.toNullable().toDDL()}) "
        f"USING {_quote_identifier(files.file_format)} OPTIONS ({options_sql})"
    )
    if partition_by:
        spark.sql(
            f"{statement} PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        )
        spark.catalog.recoverPartitions(quoted_name)
    else:
        spark.sql(statement)


def create_external_table(
    spark: SparkSession, table: str, path: str, dialect: CsvDialect = RFC_4180
) -> DataFrame:
    """Register and read an external CSV table, with string columns named from the header."""
    schema = read_csv(spark, path, dialect=dialect).schema
    options = dialect.read_options(check_headers=True)
    register_table(spark, table, FileSet(path, "csv", schema, options))
    return scan_table(spark, table)


def _quote_table_name(table: str) -> str:
    return ".".join(map(_quote_identifier, table.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
