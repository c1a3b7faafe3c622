"""Display labels for search hits: a link, a caption and an initial letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring, upper

PRICE_UNIT = "원"
CAPTION_DASH = " — "


def build_product_labels(products: DataFrame, link_prefix: str) -> DataFrame:
    """Build ``doc_id, link, caption, initial_letter`` from a product's number, price and name."""
    caption = concat(col("price").cast("string"), lit(PRICE_UNIT))
    return _select_labels(
        products, concat(lit(link_prefix), "prd_no"), caption, "product_name"
    )


def build_movie_labels(movies: DataFrame, link_prefix: str) -> DataFrame:
    """Build ``doc_id, link, caption, initial_letter`` from a movie's ID, year, plot and title."""
    caption = concat(col("release_year").cast("string"), lit(CAPTION_DASH), "plot")
    return _select_labels(movies, concat(lit(link_prefix), "doc_id"), caption, "title")


def _select_labels(
    documents: DataFrame, link: Column, caption: Column, name_col: str
) -> DataFrame:
    initial = substring(upper(name_col), 1, 1)
    return documents.select(
        "doc_id",
        link.alias("link"),
        caption.alias("caption"),
        initial.alias("initial_letter"),
    )
