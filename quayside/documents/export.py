"""Export collections to CSV and JSON Lines in formats that round-trip without data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_json
from pyspark.sql.types import StringType, StructField, StructType

from quayside.documents.collections import DOC_ID, INDEX_NAME
from quayside.functions.columns import named
from quayside.sinks.delimited import write_csv
from quayside.sinks.json_lines import write_json_lines
from quayside.sources.delimited import read_csv
from quayside.storage.formats import JSON_OPTIONS, NESTED_TYPES

MAX_DUMP_FILE_BYTES = 10 * 1024 * 1024


def export_collection(
    documents: DataFrame,
    folder: str,
    columns: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write all documents as CSV, serializing arrays and other nested fields as JSON."""

    def serialize_field(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, NESTED_TYPES):
            return to_json(value, JSON_OPTIONS)
        return value.cast("string")

    exprs = [
        serialize_field(documents.schema[name]).alias(name)
        for name in columns or documents.columns
    ]
    write_csv(documents.select(exprs), folder, mode)


def read_export(
    spark: SparkSession, folder: str, schema: StructType, id_column: str = DOC_ID
) -> DataFrame:
    """Read a CSV export using ``schema``. Empty strings become null, except in the id column."""

    def parse_field(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, NESTED_TYPES):
            return from_json(value, field.dataType, JSON_OPTIONS)
        if field.name == id_column:
            value = coalesce(value, lit(""))
        return value.cast(field.dataType)

    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return read_csv(spark, folder, string_schema).select(
        [parse_field(f).alias(f.name) for f in schema]
    )


def dump_collections(
    documents: DataFrame,
    folder: str,
    id_column: str = DOC_ID,
    max_bytes: int = MAX_DUMP_FILE_BYTES,
) -> None:
    """Write ``{"_index", "_id", "_source"}`` JSON Lines to files of at most ``max_bytes``."""
    fields = [
        named(name) for name in documents.columns if name not in (INDEX_NAME, id_column)
    ]
    dump_df = documents.select(
        col(INDEX_NAME).alias("_index"),
        named(id_column).alias("_id"),
        struct(*fields).alias("_source"),
    )
    write_json_lines(dump_df, folder, max_bytes)


def read_dump(
    spark: SparkSession, folder: str, schema: StructType, id_column: str = DOC_ID
) -> DataFrame:
    """Read a JSON Lines dump using the documents' original ``schema``."""
    source_schema = StructType(
        [field for field in schema if field.name not in (INDEX_NAME, id_column)]
    )
    dump_schema = (
        StructType()
        .add("_index", "string")
        .add("_id", schema[id_column].dataType)
        .add("_source", source_schema)
    )
    dump_df = spark.read.load(
        folder, "json", dump_schema, recursiveFileLookup=True, **JSON_OPTIONS
    )
    documents = dump_df.select(
        col("_index").alias(INDEX_NAME), col("_id").alias(id_column), "_source.*"
    )
    return documents.select(*map(named, schema.names))
