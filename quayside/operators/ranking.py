"""Sorting, top-k and per-key row selection that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from quayside.functions.columns import ColumnOrName, named


def sort_rows(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort globally, ascending with nulls first unless a key specifies otherwise.

    Range partitioning never splits equal keys. Ties are therefore broken by a hash of the row and
    its source partition ID, which spreads skewed keys and even exact duplicates across
    partitions, and is deterministic across task retries.
    """
    sort_cols = [named(key) if isinstance(key, str) else key for key in keys]
    hashable_cols = [
        named(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return (
        df.withColumn("_tie_break", F.hash(spark_partition_id(), *hashable_cols))
        .orderBy(*sort_cols, "_tie_break")
        .drop("_tie_break")
    )


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``. Each task emits only its top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) the limit is also
    applied before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_values = max_by(struct(*map(named, value_cols)), struct(*order_by))
    latest = df.groupBy(*map(named, keys)).agg(latest_values.alias("_winner"))
    return latest.select(*map(named, keys), "_winner.*").select(*map(named, df.columns))


def preview(df: DataFrame, order_by: str, n: int = 10, tail: bool = False) -> DataFrame:
    """Return the first or last ``n`` rows by a column, numbered ascending in ``preview_no``."""
    top_rows = top_k(df, [named(order_by).desc() if tail else named(order_by)], n)
    keyed_row = struct(named(order_by), struct(*map(named, df.columns)).alias("row"))
    collected = top_rows.agg(sort_array(collect_list(keyed_row)).alias("shown"))
    return collected.select(posexplode("shown.row")).select(
        (col("pos") + 1).alias("preview_no"), "col.*"
    )


def sample_one_per_group(
    df: DataFrame, column: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample one value of ``column`` per group, along with the group's ``candidate_count``.

    The value with the smallest seeded hash is selected, so each is equally likely across seeds
    and the result is independent of row order and cluster size.
    """
    sort_key = struct(xxhash64(lit(seed), *by, column), column)
    return df.groupBy(*by).agg(
        count("*").alias("candidate_count"), min_by(column, sort_key).alias(column)
    )
