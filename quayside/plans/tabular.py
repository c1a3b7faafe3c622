"""Common DataFrame queries: cleaning, joins, sorting, writes and UDFs."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from quayside.etl import customers
from quayside.functions import text
from quayside.functions.numbers import exact_integer
from quayside.operators import joins, projections, ranking, user_functions
from quayside.operators.clustering import grid_kmeans
from quayside.operators.filters import term_filter
from quayside.session import new_work_dir
from quayside.sinks import datasets, delimited
from quayside.sources import tables
from quayside.sources.delimited import read_csv
from quayside.sources.tables import read_table

NUMBER_CELLS = ("customer_id", "age", "annual_income", "spending_score")
SEGMENTS = 5


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each shopper's customer ID to an integer; invalid values become null."""
    return projections.cast_column(
        _read_shoppers(spark, data_dir), "customer_id", "int"
    )


def clean_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the numeric shopper columns and cast them to integers."""
    return projections.clean_cast(
        _read_shoppers(spark, data_dir), keep=["row_no", "feed", "gender"]
    )


def strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from product names so that spacing variants compare equal."""
    products = read_table(spark, data_dir, "products")
    return products.select(
        "doc_id", text.strip_spaces("product_name").alias("compact_name")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and remove carriage returns from the shopper columns."""
    return projections.map_columns(
        _read_shoppers(spark, data_dir), text.clean_text, ["gender", *NUMBER_CELLS]
    )


def project_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate arithmetic and comparison SQL expressions on the line items."""
    expressions = {
        "shifted": "l_quantity + 10",
        "is_below": "((l_quantity + 5) * 200) - 6 < l_extendedprice",
    }
    line_items = read_table(spark, data_dir, "lineitem")
    return projections.project_expr(
        line_items, expressions, keep=["l_orderkey", "l_linenumber"]
    )


def number_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an integer range with one row per line item and add a ``plus_ten`` column."""
    numbers = tables.number_range(
        spark, read_table(spark, data_dir, "lineitem").count()
    )
    return projections.project_expr(
        numbers, {"plus_ten": "number + 10"}, keep=["number"]
    )


def apply_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the four numeric shopper columns with a Python UDF."""
    shoppers = _read_shoppers(spark, data_dir).drop("feed")
    return user_functions.apply_udf(
        shoppers, NUMBER_CELLS, lambda value: value.replace(" ", ""), "string"
    )


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map a Python tokenizer over the deduplicated log lines."""

    def tokenize_line(line: dict) -> Iterator[tuple]:
        for word_no, word in enumerate(
            re.findall("[a-z0-9_]+", line["message"].lower()), start=1
        ):
            yield line["log_file"], line["line_no"], word_no, word

    lines = (
        read_table(spark, data_dir, "log_lines")
        .select("log_file", "line_no", "message")
        .distinct()
    )
    schema = "log_file string, line_no bigint, word_no int, word string"
    return user_functions.flat_map(lines, tokenize_line, schema)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's name and market segment."""
    customer_details = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("custkey"), "c_name", "c_mktsegment"
    )
    orders = read_table(spark, data_dir, "orders").select(
        col("o_custkey").alias("custkey"), "o_orderkey", "o_totalprice"
    )
    return joins.join_using(customer_details, orders, "custkey")


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the gateway's request log."""
    return read_table(spark, data_dir, "search_requests").distinct()


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort products globally by ascending price."""
    return ranking.sort_rows(read_table(spark, data_dir, "products"), "price")


def best_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 movies by rating."""
    return ranking.top_k(
        _read_rated_movies(spark, data_dir), [desc("rating"), "doc_id"], 25
    )


def best_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by rating for each release year."""
    order_by = [desc("rating"), "doc_id"]
    return ranking.top_k_per_group(
        _read_rated_movies(spark, data_dir), ["release_year"], order_by, 10, "year_rank"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 and last 10 shopper rows in load order."""
    shoppers = _read_shoppers(spark, data_dir)
    return joins.union_by_name(
        ranking.preview(shoppers, "row_no", tail=side == "tail").select(
            lit(side).alias("side"), "*"
        )
        for side in ("head", "tail")
    )


def put_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer profiles into a keyed table, keeping the latest row per ID."""
    profiles = term_filter(_read_shoppers(spark, data_dir), "feed", "profile")
    columns = ["customer_id", "gender", "age"]
    cleaned = projections.map_columns(
        profiles.select("row_no", *columns), text.empty_to_null, columns
    )
    return customers.upsert_items(
        cleaned, new_work_dir(spark, "profiles"), "customer_id", "row_no"
    ).read()


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products to a directory of CSV files with headers and read them back as strings."""
    output_dir = new_work_dir(spark, "products-csv")
    delimited.write_csv(read_table(spark, data_dir, "products"), output_dir)
    return read_csv(spark, output_dir)


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price list as one sorted CSV file with a fixed name, and return its rows."""
    prices = read_table(spark, data_dir, "products").select(
        "prd_no", "product_name", "price"
    )
    output_path = f"{new_work_dir(spark, 'price-list')}/prices.csv"
    return delimited.overwrite_csv(ranking.sort_rows(prices, "price"), output_path)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated log lines to a Parquet dataset and return its rows."""
    lines = read_table(spark, data_dir, "log_lines").distinct()
    return datasets.write_parquet(lines, new_work_dir(spark, "log-lines"))


def write_formatted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movies as CSV with NaN for nulls and two decimals, and read them back as strings."""
    running_hours = (col("running_time_secs") / 3600).alias("running_hours")
    movies = read_table(spark, data_dir, "movies").select(
        "doc_id", "title", "release_year", "rating", running_hours
    )
    output_dir = new_work_dir(spark, "films-csv")
    delimited.write_formatted_csv(movies, output_dir, null_text="NaN", decimals=2)
    return read_csv(
        spark, output_dir, ", ".join(f"{name} string" for name in movies.columns)
    ).fillna("")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with k-means on annual income and spending score."""
    features = ["annual_income", "spending_score"]
    raw_features = term_filter(_read_shoppers(spark, data_dir), "feed", "full").select(
        "row_no", *features
    )
    points = projections.map_columns(
        raw_features,
        lambda column: exact_integer(text.strip_spaces(column), "[0-9]{1,3}").cast(
            "int"
        ),
        features,
    )
    segments = grid_kmeans(points.dropna(), features, SEGMENTS, grid=range(1000))
    centers = {"center_income": col("center")[0], "center_score": col("center")[1]}
    return segments.withColumns(centers).drop("center")


def _read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_rows")


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_table(spark, data_dir, "movies").select(
        "doc_id", "title", "release_year", "rating"
    )
    return movies.dropna(subset="rating")
