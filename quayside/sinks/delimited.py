"""Write CSV as a directory of part files or as a single named file."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DoubleType, FloatType, StructField

from quayside.functions.columns import named
from quayside.functions.numbers import format_fixed_point
from quayside.sinks.splice import concat_files
from quayside.sources.delimited import read_csv
from quayside.storage.formats import RFC_4180, CsvDialect
from quayside.storage.location import Location


def write_csv(
    df: DataFrame,
    output_dir: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    dialect: CsvDialect = RFC_4180,
) -> None:
    """Write UTF-8 CSV to a directory, with a header in each file and cell values unchanged.

    ``mode`` is ``errorifexists``, ``append`` or ``overwrite``. With ``single_file``, the part files
    are concatenated as in ``publish_csv``. Like any Spark overwrite, ``overwrite`` deletes existing
    data as soon as the write starts; ``publish_csv`` replaces it only on success.
    """
    if mode not in ("errorifexists", "append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    if not single_file:
        df.write.save(output_dir, "csv", mode, **dialect.write_options())
        return
    location = Location(df.sparkSession, output_dir)
    target = location / f"all-{uuid.uuid4().hex}.csv"
    if mode == "append":
        publish_csv(df, str(target), dialect)
    else:
        _write_and_concat(df, location, mode, target, dialect)


def publish_csv(df: DataFrame, path: str, dialect: CsvDialect = RFC_4180) -> None:
    """Write ``df`` as a single CSV file, preserving row order and replacing any existing file.

    Avoids coalescing to one partition: part files are computed and written in parallel, then
    concatenated, and the result is renamed to the target path.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    staging = Location(
        spark, f"{str(target).rpartition('/')[0]}/_publish-{uuid.uuid4().hex}"
    )
    try:
        _write_and_concat(df, staging, "errorifexists", target, dialect)
    finally:
        staging.discard()


def overwrite_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Overwrite ``path`` with one CSV file or a directory of ordered part files, and read it back.

    Prefer part files for very large results. Spark reads a multiline CSV file in a single task,
    and on an object store the concatenation also runs in a single task.
    """
    if single_file:
        publish_csv(df, path)
    else:
        write_csv(df, path, "overwrite")
    return read_csv(df.sparkSession, path, df.schema)


def write_formatted_csv(
    df: DataFrame,
    output_dir: str,
    null_text: str = "NaN",
    decimals: int = 2,
    mode: str = "errorifexists",
) -> None:
    """Write CSV with nulls and NaNs as ``null_text`` and floats in fixed-point notation."""

    def format_column(field: StructField) -> Column:
        value = named(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        text = format_fixed_point(value, decimals) if is_float else value.cast("string")
        return coalesce(text, lit(null_text)).alias(field.name)

    write_csv(
        df.select([format_column(field) for field in df.schema]), output_dir, mode
    )


def _write_and_concat(
    df: DataFrame, parts_dir: Location, mode: str, target: Location, dialect: CsvDialect
) -> None:
    """Write part files as the only content of ``parts_dir``, then merge them into ``target``."""
    df.write.save(
        str(parts_dir), "csv", mode, **{**dialect.write_options(), "header": "false"}
    )
    part_names = sorted(
        (name for name in parts_dir.names() if name.startswith("part-")),
        key=_part_sort_key,
    )
    header = parts_dir / "_header.csv"
    parts = [parts_dir / name for name in part_names]
    header.create(_format_header(df.columns, dialect))
    concat_files(df.sparkSession, header, parts).move_to(target, replace=True)
    for temp_file in (header, *parts):
        temp_file.discard()


def _part_sort_key(name: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name like ``part-00012-<job id>-c003.csv``."""
    tokens = name.removesuffix(".csv").split("-")
    return int(tokens[1]), int(tokens[-1].removeprefix("c"))


def _format_header(column_names: list[str], dialect: CsvDialect) -> str:
    special_chars = {dialect.quote, dialect.escape}

    def quote_if_needed(name: str) -> str:
        if (
            name
            and name == name.strip()
            and not set(name) & {*special_chars, dialect.separator, *"\r\n"}
        ):
            return name
        escaped = "".join(
            dialect.escape + char if char in special_chars else char for char in name
        )
        return dialect.quote + escaped + dialect.quote

    return dialect.separator.join(map(quote_if_needed, column_names)) + "\n"
