"""Queries that read, merge, crawl and validate the contents of the file store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, get, lit, posexplode, split

from quayside.etl import text_files, workflows
from quayside.etl.customers import CUSTOMER_HEADER, GENDER
from quayside.functions.headers import clean_name_array, clean_names
from quayside.plans.documents import POST
from quayside.session import enable_json, materialize, new_work_dir
from quayside.sinks.reports import save_report
from quayside.sources import crawler, delimited, files, json_files
from quayside.sources.tables import read_table
from quayside.storage.formats import BACKSLASH_PADDED
from quayside.transfer import manifests, trees

CRAWL_ROOT = "live/crawl"
CUSTOMER_COLUMNS = [name.lower() for name in clean_names(CUSTOMER_HEADER)]


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the note files as numbered lines."""
    return files.read_lines(_read_files_under(spark, data_dir, "live/notes/"))


def read_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the chat files to UTF-8. The text is null for files that cannot be decoded."""
    return files.decode_files(_read_files_under(spark, data_dir, "live/chats/"))


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts from JSON array files as typed rows."""
    return json_files.read_json_array(
        _read_files_under(spark, data_dir, "live/posts/"), POST
    )


def read_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved rosters as one row per file, email address and status."""
    entries = json_files.read_keyed_json(
        _read_files_under(spark, data_dir, "live/rosters/"), "string"
    )
    return entries.toDF("file_path", "email", "status")


def read_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk files as one row per action/document pair."""
    return json_files.read_bulk(_read_files_under(spark, data_dir, "live/bulk/")).drop(
        "document"
    )


def read_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer CSV files with backslash escapes and padded fields.

    Records with too few or too many fields are kept.
    """
    records = delimited.parse_csv_records(
        _read_files_under(spark, data_dir, "live/dialect/"), BACKSLASH_PADDED
    )
    columns = [
        delimited.cell_at(position).alias(name)
        for position, name in enumerate(CUSTOMER_COLUMNS)
    ]
    return records.select("file_path", *columns)


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value table's type-tagged items into rows and report malformed lines."""
    page_files = _read_files_under(spark, data_dir, "live/keyed/")
    save_report(
        json_files.unreadable_items(page_files), new_work_dir(spark, "unreadable-items")
    )
    schema = ", ".join(
        f"`{name}` {'string' if name == GENDER else 'bigint'}"
        for name in CUSTOMER_HEADER
    )
    return json_files.scan_items(page_files, schema).toDF(*CUSTOMER_COLUMNS)


def merge_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer CSV files from several folders into one file and return its rows."""
    work_dir = new_work_dir(spark, "merge")
    csv_files = _read_files_under(spark, data_dir, "live/merge/")
    merged = text_files.merge_csv_files(
        csv_files, CUSTOMER_HEADER, f"{work_dir}/merged.csv", f"{work_dir}/reports"
    )
    return merged.toDF(*CUSTOMER_COLUMNS)


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the notes without the lines that contain "test", and return the lines written."""
    output_dir = new_work_dir(spark, "notes")
    text_files.drop_lines(
        _read_files_under(spark, data_dir, "live/notes/"), "test", output_dir
    )
    return files.read_lines(trees.read_files(spark, output_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of the crawled and merged files to a sanitized, unique column name."""
    headers = delimited.parse_csv_headers(
        _read_files_under(
            spark, data_dir, f"{CRAWL_ROOT}/", "live/merge/", suffix=".csv"
        )
    )
    name_pairs = arrays_zip(
        col("header").alias("header_name"),
        clean_name_array("header").alias("column_name"),
    )
    return headers.select("file_path", posexplode(name_pairs)).select(
        "file_path", (col("pos") + 1).alias("column_no"), "col.*"
    )


def crawl_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the CSV folders' schemas, register each as ``crawled_TABLE``, and list the columns."""
    columns = crawler.crawl(
        _store(spark, data_dir), CRAWL_ROOT, new_work_dir(spark, "crawled"), "crawled_"
    )
    return columns.drop("position")


def coerce_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find digit-only crawled columns and cast them to integers in ``coerced_TABLE`` views."""
    stored_files = _store(spark, data_dir)
    profile = materialize(
        crawler.digit_profile(stored_files, CRAWL_ROOT), "digit-profile"
    )
    for table_name, df in crawler.coerce_tables(
        stored_files, CRAWL_ROOT, profile
    ).items():
        df.createOrReplaceTempView(
            f"coerced_{crawler.to_catalog_table_name(table_name)}"
        )
    return profile.drop("position")


def count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live files per folder and in total."""
    return manifests.count_files(
        manifests.build_manifest(_read_files_under(spark, data_dir, "live/"))
    )


def directory_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes and file count for each top-level directory of each store."""
    path_parts = split("relative_path", "/", 2)
    manifest = manifests.build_manifest(_store(spark, data_dir)).withColumns(
        {
            "store_name": path_parts[0],
            "relative_path": coalesce(get(path_parts, 1), lit("")),
        }
    )
    return manifests.directory_sizes(manifest, by=["store_name"])


def verify_file_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backup and live directory trees by content, file by file."""
    stored_files = _store(spark, data_dir)
    live = manifests.build_manifest(stored_files, "live/")
    backup = manifests.build_manifest(stored_files, "backup/")
    return manifests.compare_manifests(live, backup, by_content=True)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose counts differ between the key-value table and its backup.

    Totals are written to a report.
    """
    live = _read_files_under(spark, data_dir, "live/keyed/")
    backup = _read_files_under(spark, data_dir, "backup/keyed/")
    return text_files.reconcile_lines(live, backup, new_work_dir(spark, "line-totals"))


def import_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported connections into each environment and return the merged connections."""
    work_dir = new_work_dir(spark, "connections")
    return workflows.import_connections(
        _store(spark, data_dir),
        "live/connections",
        f"{work_dir}/store",
        f"{work_dir}/unreadable",
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workflow run with its latest reported state."""
    return workflows.run_history(_read_files_under(spark, data_dir, "live/runs/list/"))


def decode_run_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each scheduler response and extract its execution time and status line."""
    return workflows.decode_run_output(
        _read_files_under(spark, data_dir, "live/runs/reply/")
    )


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    enable_json(spark)
    return read_table(spark, data_dir, "stored_files")


def _read_files_under(
    spark: SparkSession, data_dir: str, *prefixes: str, suffix: str = ""
) -> DataFrame:
    return files.under(_store(spark, data_dir), *prefixes, suffix=suffix)
