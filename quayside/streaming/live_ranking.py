"""Incrementally update each user's trending products from a stream of search-log entries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import floor_time, utc_literal
from quayside.operators.joins import skew_safe_join
from quayside.search.trending import (
    LOOKBACK,
    TOP_PRODUCTS,
    filter_valid_entries,
    rank_products,
)
from quayside.storage.tables import KeyedTable, AggregateTable
from quayside.streaming.runtime import StreamRun

REFRESH_INTERVAL = timedelta(seconds=10)


class LiveRanking:
    """Per-user product ranking as of the first ``refresh`` tick after the latest entry seen.

    A three-hour window sliding every ten seconds would put each entry in 1,080 windows, so entries
    are counted per tick instead. Each batch appends its counts and re-ranks only users with new
    or newly expired entries. Expired ticks are dropped during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: timedelta = LOOKBACK,
        refresh: timedelta = REFRESH_INTERVAL,
        k: int = TOP_PRODUCTS,
    ):
        if lookback % refresh:
            raise ValueError("the lookback must be a whole number of refresh ticks")
        self._lookback = lookback
        self._refresh = refresh
        self._k = k
        self._ticks = AggregateTable(
            spark, f"{path}/ticks", self._unexpired, sort_by=["tick"]
        )
        self._ranking = KeyedTable(spark, f"{path}/ranking", ["user_name"])
        self._expired_before = datetime.min

    def follow(self, entries: DataFrame, run: StreamRun) -> StreamingQuery:
        """Publish a new ranking after each batch of entries."""
        self._ranking.create(
            "user_name string, trend_rank int, product_name string, search_count bigint, "
            "as_of timestamp_ntz"
        )
        bucketed_entries = filter_valid_entries(entries).select(
            "user_name",
            "product_name",
            floor_time("logged_at", self._refresh).alias("tick"),
            lit(1).alias("search_count"),
        )
        return run.start(bucketed_entries, self._advance)

    def read(self) -> DataFrame:
        """Return the ranking as ``user_name, trend_rank, product_name, search_count, as_of``."""
        as_of = utc_literal(self._published_as_of() or datetime.min)
        return (
            self._ranking.read().dropna(subset="trend_rank").withColumn("as_of", as_of)
        )

    def _published_as_of(self) -> datetime | None:
        return self._ranking.last_write().agg(F.max("as_of")).first()[0]

    def _advance(self, batch: DataFrame, token: str) -> None:
        latest_tick = batch.agg(F.max("tick")).first()[0]
        tick = col("tick")
        previous_as_of = self._published_as_of() if self._ranking.exists() else None
        self._expired_before = (
            previous_as_of - self._lookback if previous_as_of else datetime.min
        )
        if latest_tick is None or latest_tick < self._expired_before:
            return
        as_of = max(latest_tick + self._refresh, previous_as_of or datetime.min)
        is_recent = tick >= utc_literal(as_of - self._lookback)
        self._ticks.append(batch.filter(is_recent), token)

        ticks = self._ticks.unreduced()
        expiring = ticks.filter(
            ~is_recent & (tick >= utc_literal(self._expired_before))
        )
        users = (
            batch.filter(is_recent).unionByName(expiring).select("user_name").distinct()
        )
        counts = _sum_search_counts(
            skew_safe_join(ticks.filter(is_recent), users, ["user_name"])
        )
        # Users with no remaining entries get a tombstone row of nulls to replace their old ranking.
        ranking = users.join(
            rank_products(counts, ["user_name"], self._k), "user_name", "left"
        )
        self._ranking.append(ranking.withColumn("as_of", utc_literal(as_of)), token)

    def _unexpired(self, ticks: DataFrame) -> DataFrame:
        return _sum_search_counts(
            ticks.filter(col("tick") >= utc_literal(self._expired_before)), "tick"
        )


def _sum_search_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy("user_name", "product_name", *extra_keys).agg(
        F.sum("search_count").alias("search_count")
    )
