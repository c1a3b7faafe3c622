"""Search log with one entry per successful product search, in daily collections behind an alias."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from quayside.documents.collections import INDEX_NAME, CollectionFamily
from quayside.documents.mapping import SEARCH_LOG_MAPPING
from quayside.functions.columns import ColumnOrName
from quayside.functions.text import split_request
from quayside.functions.times import format_date, file_stamp, log_stamp
from quayside.search.analysis import Analyzer
from quayside.search.requests import Catalog, index_products, requests_of_kind
from quayside.search.trending import get_trending_products
from quayside.sources.tables import FileSet, query_files

ALIAS = SEARCH_LOG_MAPPING.index_name
DAILY_PREFIX = f"{ALIAS}-"
EXPIRY_DAYS = 2

# Pre-aggregate both sides by product number to avoid a many-to-many join.
_LOGGED_PRODUCTS_SQL = """
WITH stock AS (
    SELECT prd_no, count(*) AS products, sum(price) AS prices
    FROM product_files WHERE prd_no != '' GROUP BY prd_no
), logged AS (
    SELECT index_name, prd_no, count(*) AS entries
    FROM log_files WHERE prd_no != '' GROUP BY index_name, prd_no
)
SELECT index_name,
       sum(entries * products) AS pair_count,
       sum(products) AS product_count,
       sum(entries * prices) AS price_sum
FROM logged JOIN stock USING (prd_no)
GROUP BY index_name
"""


def daily_collection_name(timestamp: ColumnOrName) -> Column:
    """Return the collection name for a timestamp's UTC date."""
    return concat(lit(DAILY_PREFIX), format_date(timestamp))


def filter_daily_entries(entries: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to entries in the daily collections."""
    return entries.filter(col(INDEX_NAME).startswith(DAILY_PREFIX))


def open_search_log(spark: SparkSession, path: str) -> CollectionFamily:
    """Open the stored search log and expose its daily collections as the ``rank_list`` view."""
    search_log = CollectionFamily(spark, path, id_column="request_id")
    search_log.add_alias(ALIAS, DAILY_PREFIX)
    return search_log


def roll_over(search_log: CollectionFamily, day: date, entries: DataFrame) -> None:
    """Run the daily rollover: add the day's collection to the alias and upsert the day's entries.

    Each entry is written to the collection it names, even one outside the alias. Idempotent.
    """
    search_log.add_member(ALIAS, f"{DAILY_PREFIX}{day.isoformat()}")
    search_log.put(
        entries.filter(
            col("logged_at").cast("date") == lit(day.isoformat()).cast("date")
        )
    )


def log_searches(
    catalog: Catalog, requests: DataFrame, search_log: CollectionFamily
) -> None:
    """Log the top hit of each ``words/user`` search, if any, to its daily collection.

    Entries are upserted by request ID, so replaying a request overwrites its existing entry.
    """
    parsed_query = split_request("q")
    searches = (
        requests_of_kind(requests, "search")
        .withColumns(
            {"search_word": parsed_query["words"], "user_name": parsed_query["user"]}
        )
        .filter(col("user_name").isNotNull())
    )
    entries = catalog.search(
        searches, "search_word", 1, "product_name", "prd_no"
    ).select(
        "request_id",
        daily_collection_name("requested_at").alias(INDEX_NAME),
        "user_name",
        "search_word",
        "product_name",
        "prd_no",
        col("requested_at").alias("logged_at"),
    )
    search_log.put(SEARCH_LOG_MAPPING.conform(entries))


def search_to_trending(
    products: DataFrame,
    analyzer: Analyzer,
    requests: DataFrame,
    index_path: str,
    search_log: CollectionFamily,
    now: datetime,
) -> DataFrame:
    """Index the products, log the searches, and rank each user's products from the stored log."""
    log_searches(index_products(products, analyzer, index_path), requests, search_log)
    return get_trending_products(search_log.read(DAILY_PREFIX), now)


def summarize_logged_products(
    spark: SparkSession, product_files: FileSet, log_files: FileSet
) -> DataFrame:
    """Join exported log files to exported product files on product number.

    Returns ``pair_count``, distinct ``product_count`` and ``price_sum`` per collection.
    """
    return query_files(
        spark, _LOGGED_PRODUCTS_SQL, product_files=product_files, log_files=log_files
    )


def time_labels(timestamp: ColumnOrName) -> list[Column]:
    """Derive ``log_stamp``, ``index_name``, ``expiry_date`` and ``file_stamp`` from a timestamp."""
    return [
        log_stamp(timestamp).alias("log_stamp"),
        daily_collection_name(timestamp).alias(INDEX_NAME),
        format_date(timestamp, EXPIRY_DAYS).alias("expiry_date"),
        file_stamp(timestamp).alias("file_stamp"),
    ]
