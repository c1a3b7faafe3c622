"""Read CSV from directories with a common schema, or from file DataFrames with per-file headers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    get,
    greatest,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.columns import ColumnOrName, bind
from quayside.functions.text import empty_to_null, trim_ascii
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.sources.files import file_text
from quayside.storage.formats import RFC_4180, CsvDialect


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    dialect: CsvDialect = RFC_4180,
) -> DataFrame:
    """Read CSV files with a header row, keeping malformed records.

    ``schema`` is applied by position. Without it, all columns are strings named from the header,
    which must then match across files: a different column order fails the read.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    return spark.read.load(
        paths, "csv", schema, **dialect.read_options(check_headers=not schema)
    )


def with_load_order(df: DataFrame, output_col: str = "load_order") -> DataFrame:
    """Add a sort key to a file scan that orders rows by file path, then by position in the file."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    return df.withColumn(output_col, sort_key)


def parse_csv_headers(files: DataFrame, dialect: CsvDialect = RFC_4180) -> DataFrame:
    """Return ``file_path`` and ``header`` (the first record's cells, or null for an empty file)."""
    return files.select("file_path", header_cells(dialect).alias("header"))


def header_cells(dialect: CsvDialect = RFC_4180) -> Column:
    """Extract the cells of each file's first record without parsing the rest of the file."""
    first_record = regexp_extract(file_text(), _record_pattern(dialect), 1)
    return bind(
        first_record, lambda record: split_cells(empty_to_null(record), dialect)
    )


def split_records(text: ColumnOrName, dialect: CsvDialect = RFC_4180) -> Column:
    """Split CSV text into raw records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_record_pattern(dialect)), 1)


def split_cells(record: Column, dialect: CsvDialect = RFC_4180) -> Column:
    """Split a record into unquoted, unescaped cells."""
    separator = _escape_regex_char(dialect.separator)
    raw_cells = regexp_extract_all(
        concat(lit(dialect.separator), record),
        lit(f"(?s){separator}({_cell_pattern(dialect)})"),
        1,
    )
    simple_split = split(record, re.escape(dialect.separator))
    return when(
        record.contains(dialect.quote),
        transform(raw_cells, lambda cell: _unquote(cell, dialect)),
    ).otherwise(transform(simple_split, trim_ascii) if dialect.trim else simple_split)


def parse_csv_records(
    files: DataFrame,
    dialect: CsvDialect = RFC_4180,
    text: ColumnOrName | None = None,
    keep_empty: bool = False,
    keep_order: bool = False,
) -> DataFrame:
    """Return ``file_path``, ``header``, ``record_no`` (1-based) and ``cells`` per data record.

    ``text`` overrides the files' UTF-8 content. With ``keep_empty``, a file without data records
    yields one row with null ``record_no`` and ``cells``, and every row includes its file's
    ``record_count`` (null if the text is null). Unless ``keep_order`` is set, the records of
    a large file may be repartitioned across tasks.
    """
    records = col("records")
    explode = posexplode_outer if keep_empty else posexplode
    content = file_text() if text is None else text
    record_count = when(records.isNotNull(), greatest(size(records) - 1, lit(0)))
    file_cols = ["file_path", "header", *(["record_count"] if keep_empty else [])]
    raw_records = (
        files.select("file_path", split_records(content, dialect).alias("records"))
        .withColumns(
            {
                "header": split_cells(get(records, 0), dialect),
                "record_count": record_count,
            }
        )
        .select(*file_cols, explode(F.slice(records, 2, size(records))))
    )
    return (
        raw_records
        if keep_order
        else repartition_for_parallelism(raw_records, "file_path", "pos")
    ).select(
        *file_cols,
        (col("pos") + 1).alias("record_no"),
        split_cells(col("col"), dialect).alias("cells"),
    )


def cell_at(index: int | Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    return empty_to_null(get("cells", index))


def cell_by_header(header_name: str) -> Column:
    """Look up a cell by exact header name. Returns null if it is empty or the column is missing."""
    return cell_at(array_position("header", header_name).cast("int") - 1)


def record_as_json() -> Column:
    """Serialize a record as a JSON object keyed by header name.

    Missing cells become null, empty cells stay empty strings and extra cells are dropped.
    For duplicate header names, the last occurrence is used.
    """
    header = col("header")
    unique_names = array_distinct("header")

    def get_last_cell(name: Column) -> Column:
        reverse_position = array_position(reverse(header), name).cast("int")
        return get("cells", size(header) - reverse_position)

    return to_json(
        map_from_arrays(unique_names, transform(unique_names, get_last_cell))
    )


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _quoted_cell_patterns(dialect: CsvDialect) -> tuple[str, str, str]:
    """Return regex patterns for the opening quote, body and closing quote of a quoted cell.

    Possessive quantifiers keep matching linear and avoid stack growth at any cell length.
    An unterminated quote extends to the end of the file.
    """
    quote = _escape_regex_char(dialect.quote)
    escape = _escape_regex_char(dialect.escape)
    padding = (
        rf"[ \t\x0b\f&&[^{_escape_regex_char(dialect.separator)}]]*+"
        if dialect.trim
        else ""
    )
    escaped = "" if escape == quote else f"|{escape}.?"
    return (
        padding + quote,
        f"(?:[^{quote}{escape}]++|{quote}{quote}{escaped})*+",
        f"{quote}?+",
    )


def _cell_pattern(dialect: CsvDialect) -> str:
    unquoted = rf"(?:[^{_escape_regex_char(dialect.separator)}\r\n]++|\r(?!\n))*+"
    return f"(?:{''.join(_quoted_cell_patterns(dialect))})?+{unquoted}"


def _record_pattern(dialect: CsvDialect) -> str:
    cell = _cell_pattern(dialect)
    # Fast path: most records have no quotes and can be matched whole instead of cell by cell.
    unquoted = rf"[^{_escape_regex_char(dialect.quote)}\r\n]++"
    return rf"(?s)(?!\r?\n|\z)({unquoted}|{cell}(?:{_escape_regex_char(dialect.separator)}{cell})*+)(?:\r?\n|\z)"


def _unquote(cell: Column, dialect: CsvDialect) -> Column:
    opening, body, closing = _quoted_cell_patterns(dialect)
    quote = _escape_regex_char(dialect.quote)
    escape = _escape_regex_char(dialect.escape)
    pattern = rf"(?s)\A{opening}({body}){closing}(.*)"
    unescaped = regexp_replace(
        regexp_extract(cell, pattern, 1),
        f"(?:{quote}(?={quote})|{escape})([{quote}{escape}])",
        "$1",
    )
    suffix = regexp_extract(cell, pattern, 2)
    raw_value = cell
    if dialect.trim:
        suffix = trim_ascii(suffix)
        raw_value = trim_ascii(raw_value)
    return when(
        raw_value.startswith(dialect.quote), concat(unescaped, suffix)
    ).otherwise(raw_value)
