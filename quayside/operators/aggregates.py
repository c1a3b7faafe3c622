"""Exact and approximate count aggregations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.functions.columns import named
from quayside.operators.ranking import top_k_per_group

# 2**14 registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14
# The error of a frequent-items sketch with m counters is less than this factor times total / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 4
_SKETCH_MERGE_GROUPS = 512


def top_terms(df: DataFrame, fields: Sequence[str], size: int = 10) -> DataFrame:
    """Find the ``size`` most frequent non-null values of each field, counted exactly in one scan.

    Returns ``field_name, term_rank, term, doc_count`` and ``other_count``, the number of rows
    with any other non-null value. Ties are broken by ascending term.
    """
    terms_df = df.select([named(field).cast("string") for field in fields]).unpivot(
        [], [named(field) for field in fields], "field_name", "term"
    )
    counts_df = (
        terms_df.filter(col("term").isNotNull())
        .groupBy("field_name", "term")
        .agg(count("*").alias("doc_count"))
    )
    totals_df = counts_df.groupBy("field_name").agg(F.sum("doc_count").alias("total"))
    top_terms_df = top_k_per_group(
        counts_df, ["field_name"], [desc("doc_count"), "term"], size, "term_rank"
    )
    top_terms_total = F.sum("doc_count").over(Window.partitionBy("field_name"))
    other_count = (col("total") - top_terms_total).alias("other_count")
    return top_terms_df.join(totals_df, "field_name").select(
        "field_name", "term_rank", "term", "doc_count", other_count
    )


def approx_distinct_with_total(
    df: DataFrame,
    group_col: str,
    estimate_cols: Mapping[str, str],
    total_label: str = "all",
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts per group, plus a grand total row.

    ``estimate_cols`` maps each output column to the column whose distinct non-null values it
    counts. The total merges the per-group sketches, so input rows are read once and never shuffled.
    """
    sketches_df = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        *[
            _distinct_sketch(named(source)).alias(name)
            for name, source in estimate_cols.items()
        ],
    )
    total_df = sketches_df.agg(
        lit(total_label).alias(group_col),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in estimate_cols],
    )
    return sketches_df.unionByName(total_df).withColumns(
        {name: hll_sketch_estimate(name) for name in estimate_cols}
    )


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find heavy hitters that make up at least ``share`` of a column, in one pass and fixed memory.

    Returns the value, ``count_estimate`` and the exact ``total``. Estimates are off by at most
    ``error`` times the total, and no value with a frequency below ``share - error`` is reported.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    n_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (error / 2))
    max_items = math.ceil(1 / (share - error))
    sketch = call_function("approx_top_k_accumulate", named(column), lit(n_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(n_counters))
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(max_items)
    )
    # Merge the per-task sketches in two stages, so that no single task has to read them all.
    # Grouping by a constant skips the second stage on empty input, which it cannot handle.
    return (
        df.filter(named(column).isNotNull())
        .withColumn("_merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("total").alias("total"))
        .select(inline("frequent"), "total")
        .toDF(column, "count_estimate", "total")
        .filter(col("count_estimate") >= col("total") * (share - error / 2))
    )
