"""Operators that compute, clean, cast and rename columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from quayside.functions.columns import named
from quayside.functions.headers import clean_names, distinct_names
from quayside.functions.numbers import DIGITS_PATTERN, exact_integer, truncated_integer
from quayside.functions.text import clean_text, empty_to_null, strip_spaces
from quayside.session import materialize


def map_columns(
    df: DataFrame,
    transform: Callable[[Column], Column],
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Apply ``transform`` to the given columns (all by default) in a single projection."""
    target_cols = (
        df.columns
        if columns is None
        else [resolve_column_name(df, name) for name in columns]
    )
    return df.withColumns({name: transform(named(name)) for name in target_cols})


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve ``name`` case-insensitively to the column name used in the schema."""
    for column in df.columns:
        if column.lower() == name.lower():
            return column
    raise ValueError(f"no column {name!r} among {df.columns}")


def project_expr(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by one column per named SQL expression."""
    computed_cols = [expr(sql).alias(name) for name, sql in expressions.items()]
    return df.select(*map(named, keep), *computed_cols)


def cast_column(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Cast one column. Invalid values become null; integer casts truncate plain decimals."""
    is_string = isinstance(
        df.schema[resolve_column_name(df, column)].dataType, StringType
    )
    if is_string and isinstance(DataType.fromDDL(data_type), IntegralType):
        return map_columns(df, lambda col: truncated_integer(col, data_type), [column])
    return map_columns(df, lambda col: col.try_cast(data_type), [column])


def clean_cast(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Remove spaces from every column not in ``keep`` and cast it to a 32-bit integer."""
    excluded_cols = {resolve_column_name(df, name) for name in keep}
    integer_cols = [name for name in df.columns if name not in excluded_cols]
    return map_columns(
        df, lambda col: truncated_integer(strip_spaces(col)), integer_cols
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename the columns to clean, distinct names: ``Annual Income (k$)`` to ``Annual_Income``."""
    return df.toDF(*clean_names(df.columns))


def coerce_digits(df: DataFrame) -> DataFrame:
    """Clean the string columns and cast those that contain only digits to integers."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return df
    cleaned = map_columns(df, lambda col: empty_to_null(clean_text(col)), string_cols)
    integer_flags = cleaned.select(
        [
            bool_and(
                when(col.isNotNull(), exact_integer(col, DIGITS_PATTERN).isNotNull())
            )
            for col in map(named, string_cols)
        ]
    ).first()
    integer_cols = [
        name for name, is_integer in zip(string_cols, integer_flags) if is_integer
    ]
    return map_columns(cleaned, lambda col: col.cast("bigint"), integer_cols)


def promote_header(df: DataFrame, order: str | None = None) -> DataFrame:
    """Use the first row as the column names and drop it. Data rows equal to the header are kept.

    The first row is the one with the smallest ``order``, a column of unique values that is passed
    through unchanged. Without ``order``, ``df`` is assumed to be a scan of files that each begin
    with the header row.
    """
    header_row = (df.orderBy(named(order)) if order else df).first()
    if header_row is None:
        return df
    names = [name if name == order else header_row[name] or name for name in df.columns]
    file_position = struct(input_file_block_start(), monotonically_increasing_id())
    file, position = (
        (lit(""), struct(named(order))) if order else (input_file_name(), file_position)
    )
    indexed = df.select(
        struct("*").alias("row"), file.alias("file"), position.alias("place")
    )
    headers = materialize(
        indexed.groupBy("file").agg(F.min("place").alias("place")), "headers"
    )
    data_rows = indexed.join(headers, ["file", "place"], "left_anti")
    return data_rows.select("row.*").toDF(*distinct_names(names))
