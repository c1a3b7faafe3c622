"""Joins, upserts and comparisons between tables.

Input tables get no broadcast hints: the planner chooses a broadcast join when it measures one
side as small enough. ``prefilter`` broadcasts only bucket IDs, at most ``KEY_BUCKETS`` of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod

from quayside.functions.columns import ColumnOrName, named
from quayside.operators.projections import resolve_column_name

KEY_BUCKETS = 1 << 20


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An input that was just aggregated or
    ranked by the same keys silently disables this. Adding a hash of the keys as an extra join key
    forces dedicated shuffles for the join, without changing which rows match.
    """
    key_schema = (
        left.select(*map(named, keys)).union(right.select(*map(named, keys))).schema
    )
    key_hash = F.hash(*[named(key.name).cast(key.dataType) for key in key_schema])
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def key_bucket(*keys: ColumnOrName) -> Column:
    """Hash the key columns into one of ``KEY_BUCKETS`` buckets."""
    return pmod(F.hash(*keys), lit(KEY_BUCKETS))


def prefilter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows that may have a match in ``lookup_df``.

    The hash buckets of the lookup keys are broadcast instead of the keys, so the broadcast size
    is bounded for any input. Bucket collisions leave false positives for a later join to drop.
    """
    key_schema = (
        df.select(*map(named, keys)).union(lookup_df.select(*map(named, keys))).schema
    )
    bucket = key_bucket(*[named(key.name).cast(key.dataType) for key in key_schema])
    lookup_buckets = lookup_df.select(bucket.alias("_bucket")).distinct()
    return df.join(broadcast(lookup_buckets), bucket == col("_bucket"), "left_semi")


def join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a case-insensitive column name. The key appears once, cased as in ``left``."""
    join_key = resolve_column_name(left, key)
    right = right.withColumnRenamed(resolve_column_name(right, key), join_key)
    return skew_safe_join(left, right, [join_key])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows entirely and adding new ones."""
    unmatched = target.join(source.select(*map(named, keys)), list(keys), "left_anti")
    return union_by_name([unmatched.select(*map(named, target.columns)), source])


def occurrence_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return every distinct row with its ``source_count`` and ``target_count``.

    Both inputs must have the same columns. This takes one shuffle with partial aggregation, so
    heavily duplicated rows do not cause skew.
    """
    combined = source.withColumn("_in_source", lit(True)).unionByName(
        target.withColumn("_in_source", lit(False))
    )
    return combined.groupBy(*map(named, source.columns)).agg(
        count_if("_in_source").alias("source_count"),
        count_if(~col("_in_source")).alias("target_count"),
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows whose source and target counts differ; empty if the tables match."""
    return occurrence_counts(source, target).filter(
        col("source_count") != col("target_count")
    )
