"""Jobs for directories of text files: merging CSVs, and filtering and reconciling lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract_all,
    zeroifnull,
)

from quayside.functions.paths import parent_folder
from quayside.functions.text import strip_line_ending
from quayside.operators.joins import occurrence_counts, union_by_name
from quayside.session import cached, materialize
from quayside.sinks.delimited import overwrite_csv
from quayside.sinks.reports import save_report
from quayside.sources.delimited import cell_at, parse_csv_records, header_cells
from quayside.sources.files import file_text, read_lines
from quayside.transfer.trees import read_files, write_files


def merge_csv_folders(
    spark: SparkSession,
    folders: Sequence[str],
    header: Sequence[str],
    output: str,
    reports_path: str,
    single_file: bool = True,
) -> DataFrame:
    """Recursively read ``folders`` and merge their CSV files with ``merge_csv_files``."""
    files_df = union_by_name(
        read_files(spark, folder).withColumn(
            "file_path", concat(lit(f"{folder}/"), "file_path")
        )
        for folder in folders
    )
    return merge_csv_files(files_df, header, output, reports_path, single_file)


def merge_csv_files(
    files_df: DataFrame,
    header: Sequence[str],
    output: str,
    reports_path: str,
    single_file: bool = True,
) -> DataFrame:
    """Merge ``.csv`` files that exactly match ``header`` into ``output`` and return a scan of it.

    Duplicate records are kept. Under ``reports_path``, ``left_out`` lists the skipped CSV files
    with their actual headers, and ``folders`` has each folder's ``file_count`` and
    ``merged_count``. ``single_file`` is passed to ``overwrite_csv``. Files are read once, and only
    matching files are parsed into records.
    """
    csv_files_df = files_df.filter(col("file_path").endswith(".csv"))
    header_matches = col("header").eqNullSafe(lit(list(header)))

    with_header_df = csv_files_df.select(
        "file_path", "file_bytes", header_cells().alias("header")
    )
    with cached(with_header_df):
        save_report(
            with_header_df.filter(~header_matches).drop("file_bytes"),
            f"{reports_path}/left_out",
        )
        folder_counts_df = with_header_df.groupBy(
            parent_folder("file_path").alias("folder")
        ).agg(
            count("*").alias("file_count"),
            count_if(header_matches).alias("merged_count"),
        )
        save_report(folder_counts_df, f"{reports_path}/folders")
        columns = [
            cell_at(position).alias(name) for position, name in enumerate(header)
        ]
        merged_df = parse_csv_records(
            with_header_df.filter(header_matches), keep_order=True
        ).select(columns)
        return overwrite_csv(merged_df, output, single_file)


def remove_matching_lines(files_df: DataFrame, pattern: str) -> DataFrame:
    """Remove lines containing a regex match from each file, preserving line endings."""
    lines = regexp_extract_all(file_text(), lit(r"[^\n]*+\n|[^\n]++"), 0)
    filtered_lines = F.filter(
        lines, lambda line: ~strip_line_ending(line).rlike(pattern)
    )
    return files_df.withColumn(
        "file_bytes", array_join(filtered_lines, "").cast("binary")
    )


def drop_lines(files_df: DataFrame, pattern: str, output: str) -> None:
    """Remove lines matching ``pattern`` and write each file to its path under ``output``."""
    write_files(remove_matching_lines(files_df, pattern), output)


def reconcile_lines(
    source: DataFrame, target: DataFrame, report_path: str
) -> DataFrame:
    """Find non-empty lines whose counts across all files differ between source and target.

    Returns ``line_text, source_count, target_count`` and saves both totals to ``report_path``.
    """

    def read_nonempty_lines(files_df: DataFrame) -> DataFrame:
        return read_lines(files_df).select("line_text").filter(col("line_text") != "")

    counts_df = materialize(
        occurrence_counts(read_nonempty_lines(source), read_nonempty_lines(target)),
        "line-counts",
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("source_count", "target_count")
    ]
    save_report(counts_df.agg(*totals), report_path)
    return counts_df.filter(col("source_count") != col("target_count"))
