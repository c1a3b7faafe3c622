"""Most-searched products per user, from log entries with ``user_name, product_name, logged_at``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    desc,
    explode,
    floor,
    inline,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from quayside.functions.times import SECOND, seconds_since
from quayside.operators.filters import time_range
from quayside.operators.joins import skew_safe_join
from quayside.operators.ranking import top_k_per_group
from quayside.session import materialize

LOOKBACK = timedelta(hours=3)
TOP_PRODUCTS = 10
BUCKET_DURATION = timedelta(minutes=5)

_USER_BUCKET_KEYS = ["user_name", "block"]
_CANDIDATE_KEYS = [*_USER_BUCKET_KEYS, "product_name"]


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a non-null user name and product name."""
    is_valid = col("user_name").isNotNull() & col("product_name").isNotNull()
    return entries.filter(is_valid).select("user_name", "product_name", "logged_at")


def rank_products(counts: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` products per group by ``search_count``, breaking ties by name."""
    ranked = top_k_per_group(
        counts, group_cols, [desc("search_count"), "product_name"], k, "trend_rank"
    )
    return ranked.select(*group_cols, "trend_rank", "product_name", "search_count")


def get_trending_products(
    entries: DataFrame,
    now: datetime,
    lookback: timedelta = LOOKBACK,
    k: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return each user's top ``k`` products in the ``lookback`` window ending at ``now``."""
    recent = time_range(filter_valid_entries(entries), "logged_at", now, lookback)
    counts = recent.groupBy("user_name", "product_name").agg(
        F.count("*").alias("search_count")
    )
    return rank_products(counts, ["user_name"], k)


def get_trending_per_request(
    entries: DataFrame,
    requests: DataFrame,
    lookback: timedelta = LOOKBACK,
    k: int = TOP_PRODUCTS,
    block: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Join each request to the top ``k`` products of ``user_name`` just before ``requested_at``.

    Joining requests directly to their user's entries or products would be quadratic for a highly
    active user. Two exact steps keep the work linear in entries plus requests, even during a burst:

    1. Split time into buckets. Lookback windows for requests in one bucket share the same full
       buckets and differ only in the two boundary buckets, giving lower and upper bounds on each
       product's count. Only products whose upper bound reaches the k-th highest lower bound remain
       candidates for that bucket.
    2. A candidate's count is piecewise constant over time. Decompose each interval into the nodes
       of a segment tree over its bucket, and keep the top ``k`` per node. A request then reads only
       the path from its leaf to the root. A leaf is one *tick*, the log's timestamp resolution.

    Requests in the same tick are ranked once. The bucket size, ``block``, does not affect results.
    """
    if lookback % block or block % SECOND:
        raise ValueError(
            "the lookback must be a whole number of blocks, and a block of seconds"
        )
    entries = filter_valid_entries(entries)
    tick_rate = _ticks_per_second(entries)
    ticks_per_bucket = block // SECOND * tick_rate
    lookback_buckets = lookback // block
    num_leaves = 1 << (ticks_per_bucket - 1).bit_length()

    def add_bucket_and_leaf(df: DataFrame, tick: Column, bucket_col: str) -> DataFrame:
        """Add the tick's bucket and segment tree ``leaf``. Node n has children 2n and 2n + 1."""
        offset = pmod(tick, lit(ticks_per_bucket))
        bucket_id = ((tick - offset) / ticks_per_bucket).cast("bigint")
        return df.withColumns(
            {bucket_col: bucket_id, "leaf": offset.cast("bigint") + num_leaves}
        )

    entries = add_bucket_and_leaf(
        entries, floor(seconds_since("logged_at") * tick_rate), "entry_block"
    )
    requests = add_bucket_and_leaf(
        requests, ceil(seconds_since("requested_at") * tick_rate) - 1, "block"
    )
    tick_keys = [*_USER_BUCKET_KEYS, "leaf"]
    request_ticks = requests.select(tick_keys).distinct()

    candidates = materialize(
        _prune_candidates(
            _compute_count_bounds(entries, request_ticks, lookback_buckets), k
        ),
        "contenders",
    )
    intervals = _compute_count_intervals(
        candidates, entries, lookback_buckets, num_leaves
    )
    levels = range(num_leaves.bit_length())
    covering_nodes = _get_covering_nodes(col("leaf"), col("until"), levels)
    node_top_k = rank_products(
        intervals.withColumn("node", explode(covering_nodes)),
        [*_USER_BUCKET_KEYS, "node"],
        k,
    )
    ancestors = array([shiftright("leaf", level) for level in levels])
    request_nodes = request_ticks.withColumn("node", explode(ancestors))
    ranking = rank_products(
        skew_safe_join(request_nodes, node_top_k, [*_USER_BUCKET_KEYS, "node"]),
        tick_keys,
        k,
    )
    return skew_safe_join(requests, ranking, tick_keys).drop("block", "leaf")


def _ticks_per_second(entries: DataFrame) -> int:
    fraction = seconds_since("logged_at") % 1
    required_rate = when(fraction * 1000 % 1 != 0, 10**6).when(fraction != 0, 1000)
    return entries.agg(F.max(required_rate)).first()[0] or 1


def _compute_count_bounds(
    entries: DataFrame, request_ticks: DataFrame, lookback_buckets: int
) -> DataFrame:
    """Compute each product's count bounds and initial count per user and bucket with requests."""
    bucket = col("block")
    entry_bucket = col("entry_block")
    count = col("count")
    bucket_counts = (
        entries.groupBy("user_name", "product_name", "entry_block")
        .count()
        .withColumn("stretch", floor(entry_bucket / lookback_buckets))
    )
    # A lookback spans two range-join bins, so a count joins at most 2 * lookback_buckets buckets.
    request_bin = floor(bucket / lookback_buckets)
    request_buckets = (
        request_ticks.select(_USER_BUCKET_KEYS)
        .distinct()
        .withColumn("stretch", explode(array(request_bin - 1, request_bin)))
    )
    is_interior = entry_bucket.between(bucket - lookback_buckets + 1, bucket - 1)
    return (
        bucket_counts.join(request_buckets, ["user_name", "stretch"])
        .filter(entry_bucket.between(bucket - lookback_buckets, bucket))
        .groupBy(_CANDIDATE_KEYS)
        .agg(
            F.sum(count * is_interior.cast("int")).alias("least"),
            F.sum(count * (entry_bucket < bucket).cast("int")).alias("opening"),
            F.sum(count).alias("most"),
        )
    )


def _prune_candidates(bounds: DataFrame, k: int) -> DataFrame:
    """Drop products guaranteed to rank below at least ``k`` others throughout their bucket."""
    thresholds = (
        top_k_per_group(bounds, _USER_BUCKET_KEYS, [desc("least"), "product_name"], k)
        .filter(col("rank") == k)
        .select(
            *_USER_BUCKET_KEYS,
            col("least").alias("bar"),
            col("product_name").alias("bar_name"),
        )
    )
    wins_tiebreak = (col("most") == col("bar")) & (
        col("product_name") <= col("bar_name")
    )
    meets_threshold = (col("most") > col("bar")) | wins_tiebreak
    return (
        skew_safe_join(bounds, thresholds, _USER_BUCKET_KEYS, "left")
        .filter(col("bar").isNull() | meets_threshold)
        .select(*_CANDIDATE_KEYS, "opening")
    )


def _compute_count_intervals(
    candidates: DataFrame, entries: DataFrame, lookback_buckets: int, num_leaves: int
) -> DataFrame:
    """Compute each candidate's ``search_count`` over ``[leaf, until)`` intervals of its bucket."""

    def make_delta(bucket_offset: int, delta: int) -> Column:
        bucket = col("entry_block") + bucket_offset
        return struct(bucket.alias("block"), lit(delta).alias("step"))

    window_events = inline(array(make_delta(0, 1), make_delta(lookback_buckets, -1)))
    deltas = entries.select("user_name", "product_name", "leaf", window_events)
    leaf_window = Window.partitionBy(_CANDIDATE_KEYS).orderBy("leaf")
    return (
        skew_safe_join(deltas, candidates, _CANDIDATE_KEYS, "left_semi")
        .select(*_CANDIDATE_KEYS, "leaf", "step")
        .union(candidates.select(*_CANDIDATE_KEYS, lit(num_leaves), "opening"))
        .groupBy(*_CANDIDATE_KEYS, "leaf")
        .agg(F.sum("step").alias("step"))
        .select(
            *_CANDIDATE_KEYS,
            "leaf",
            lead("leaf", default=2 * num_leaves).over(leaf_window).alias("until"),
            F.sum("step").over(leaf_window).alias("search_count"),
        )
        .filter(col("search_count") > 0)
    )


def _get_covering_nodes(start: Column, stop: Column, levels: range) -> Column:
    """Return the segment tree nodes covering leaves ``[start, stop)``, at most two per level."""
    nodes = []
    for level in levels:
        low = shiftright(start - 1, level) + 1
        high = shiftright(stop, level)
        nodes.append(when((low < high) & (low % 2 == 1), low))
        nodes.append(when((low < high) & (high % 2 == 1), high - 1))
    return array_compact(array(nodes))
