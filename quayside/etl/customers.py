"""Five ETL jobs that clean, upsert, join and publish customer CSV extracts.

Each job takes input and output paths and returns a DataFrame that reads the written output.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.functions.columns import named
from quayside.functions.numbers import (
    SIGNED_INTEGER_PATTERN,
    exact_integer,
    without_leading_zeros,
)
from quayside.functions.text import clean_text, empty_to_null, trim_ascii
from quayside.operators.joins import join_using
from quayside.operators.projections import (
    cast_column,
    clean_cast,
    map_columns,
    normalize_headers,
    promote_header,
    resolve_column_name,
)
from quayside.operators.ranking import latest_per_key, sort_rows
from quayside.sinks.datasets import write_parquet
from quayside.sinks.delimited import overwrite_csv, write_csv, write_formatted_csv
from quayside.sinks.reports import save_report
from quayside.sources.catalog import create_external_table, register_table, scan_table
from quayside.sources.delimited import read_csv, with_load_order
from quayside.sources.tables import FileSet
from quayside.storage.formats import BACKSLASH_PADDED
from quayside.storage.tables import KeyedTable

# The header of a full customer extract.
CUSTOMER_ID = "CustomerID"
GENDER = "Gender"
AGE = "Age"
ANNUAL_INCOME = "Annual Income (k$)"
SPENDING_SCORE = "Spending Score (1-100)"
CUSTOMER_HEADER = (CUSTOMER_ID, GENDER, AGE, ANNUAL_INCOME, SPENDING_SCORE)


def upsert_items(
    df: DataFrame, path: str, key: str, order_by: str = "load_order"
) -> KeyedTable:
    """Upsert rows into the keyed table at ``path``, creating it if needed.

    The latest row per key by ``order_by`` replaces the entire item. Rows with a null key are
    dropped. Items are stored as JSON objects with null fields omitted.
    """
    items_table = KeyedTable(df.sparkSession, path, [key], file_format="json")
    items_table.append(
        latest_per_key(df.filter(named(key).isNotNull()), [key], [order_by]).drop(
            order_by
        )
    )
    return items_table


def customer_join_etl(
    spark: SparkSession,
    profiles_path: str,
    spending_path: str,
    *,
    items_path: str,
    export_path: str,
    output: str,
    table: str,
    key: str = CUSTOMER_ID,
    mode: str = "append",
    single_file: bool = False,
) -> DataFrame:
    """Upsert and export the profiles, join the export to the spending extract and write the result.

    Join keys are compared as strings (``01`` does not match ``1``), then cast to integers for
    sorting. The output folder is registered as ``table``. ``mode`` and ``single_file`` are passed
    to ``write_csv``.
    """
    profiles_df = with_load_order(read_csv(spark, profiles_path))
    key = resolve_column_name(profiles_df, key)
    items_df = upsert_items(profiles_df, items_path, key).read()
    write_csv(items_df, export_path, "overwrite")

    joined_df = join_using(
        read_csv(spark, export_path, items_df.schema),
        read_csv(spark, spending_path),
        key,
    )
    result_df = sort_rows(cast_column(joined_df, key, "int"), key)
    write_csv(result_df, output, mode, single_file)
    register_table(spark, table, FileSet(output, "csv", result_df.schema))
    return scan_table(spark, table)


def clean_sort_etl(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    string_columns: Collection[str] = (GENDER,),
    order_by: str = SPENDING_SCORE,
    single_file: bool = True,
) -> DataFrame:
    """Register CSV as ``table``, cast all but ``string_columns`` to integers and write it sorted."""
    result_df = sort_rows(
        clean_cast(create_external_table(spark, table, source), string_columns),
        order_by,
    )
    return overwrite_csv(result_df, output, single_file)


def clean_parquet_etl(
    spark: SparkSession,
    source: str,
    output: str,
    string_columns: Collection[str] = (GENDER,),
    order_by: str = SPENDING_SCORE,
) -> DataFrame:
    """Convert padded, backslash-escaped CSV to typed, deduplicated and sorted Parquet.

    Column names are normalized in the output.
    """
    raw_df = read_csv(spark, source, dialect=BACKSLASH_PADDED)
    trimmed_df = map_columns(
        raw_df, lambda col: empty_to_null(trim_ascii(col)), string_columns
    )
    deduped_df = clean_cast(trimmed_df, string_columns).distinct()
    return write_parquet(
        normalize_headers(sort_rows(deduped_df, order_by)), output, "overwrite"
    )


def external_table_etl(
    spark: SparkSession,
    source: str,
    csv_output: str,
    parquet_output: str,
    table: str,
    order_by: str = "Spending_Score",
) -> DataFrame:
    """Create external ``table`` over CSV files and convert it with ``clean_and_export_table``."""
    df = create_external_table(spark, table, source)
    return clean_and_export_table(df, csv_output, parquet_output, order_by)


def clean_and_export_table(
    df: DataFrame, csv_output: str, parquet_output: str, order_by: str
) -> DataFrame:
    """Write an all-string table as cleaned, sorted CSV, then as deduplicated all-string Parquet.

    If the columns are still ``_c0, _c1, ...``, the first row is used as the header. Column names
    are normalized, values are trimmed, leading zeros are stripped from integers and empty values
    become ``NaN``. The CSV is sorted in ascending numeric order by ``order_by``, a normalized
    column name, and is read back to produce the Parquet output.
    """
    if df.columns == [f"_c{position}" for position in range(len(df.columns))]:
        df = promote_header(df)
    trimmed_df = map_columns(normalize_headers(df), clean_text)
    cleaned_df = map_columns(
        trimmed_df, lambda col: without_leading_zeros(empty_to_null(col))
    )
    sort_key = named(order_by).try_cast("double").asc_nulls_last()
    write_formatted_csv(sort_rows(cleaned_df, sort_key), csv_output, mode="overwrite")
    exported_df = read_csv(df.sparkSession, csv_output, cleaned_df.schema)
    return write_parquet(exported_df.distinct(), parquet_output, "overwrite")


def keyed_sort_etl(
    spark: SparkSession,
    source: str,
    *,
    items_path: str,
    rejects_path: str,
    output: str,
    key: str = CUSTOMER_ID,
    keep: Collection[str] = (GENDER,),
    order: str = SPENDING_SCORE,
    single_file: bool = True,
) -> DataFrame:
    """Upsert the last row per key from an extract into a keyed table and export it as sorted CSV.

    Columns not in ``keep`` are parsed as 64-bit integers. Rows with a null key or an invalid
    integer are reported under ``rejects_path`` and excluded from the upsert.
    """
    raw_df = read_csv(spark, source)
    integer_columns = [name for name in raw_df.columns if name not in keep]

    def parse_integer(col: Column) -> Column:
        return exact_integer(trim_ascii(col), SIGNED_INTEGER_PATTERN)

    is_rejected = named(key).isNull()
    for col in map(named, integer_columns):
        is_rejected |= col.isNotNull() & parse_integer(col).isNull()
    save_report(raw_df.filter(is_rejected), rejects_path)

    valid_df = map_columns(
        with_load_order(raw_df).filter(~is_rejected), parse_integer, integer_columns
    )
    items_df = upsert_items(valid_df, items_path, key).read()
    return overwrite_csv(sort_rows(items_df, order), output, single_file)
