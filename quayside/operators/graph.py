"""Shortest-path distances in a directed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from quayside.operators.joins import skew_safe_join
from quayside.session import IterationMaterializer


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a goal, with the ``hops`` to its nearest ``goal``.

    ``edges`` has the columns ``node`` and ``target``; ``goals`` lists distinct values of
    ``node``. A goal is zero hops from itself, and ties are broken by the smallest goal value.

    This is Bellman-Ford with pointer jumping. In each iteration, a node inherits its targets'
    shortest routes and extends its paths past targets with a single outgoing path. The number of
    paths never grows, and a chain of n nodes takes about log2(n) iterations instead of n. Each
    iteration's output replaces the previous one in the shared directory.
    """
    goals = goals.select("node")
    goal_targets = goals.select(
        col("node").alias("target"), lit(True).alias("is_route")
    )
    materializer = IterationMaterializer("links")
    paths = materializer.store(
        edges.filter(col("node") != col("target"))
        .join(goals, "node", "left_anti")
        .join(goal_targets, "target", "left")
        .select(
            "node",
            lit(1).alias("hops"),
            "target",
            col("is_route").isNotNull().alias("is_route"),
        )
    )
    improved = True
    while improved:
        paths = materializer.store(_relax_edges(paths))
        improved = not paths.filter(col("is_route") & col("is_new")).isEmpty()
    routes = paths.filter("is_route").select(
        "node", "hops", col("target").alias("goal")
    )
    return routes.union(goals.select("node", lit(0), "node"))


def _relax_edges(paths: DataFrame) -> DataFrame:
    """Run one relaxation step. A path either ends at a goal (``is_route``) or needs extending."""
    is_route = col("is_route")
    path = struct("hops", "target")
    outgoing = paths.groupBy("node").agg(
        F.min(when(is_route, path)).alias("best_route"),
        F.min(when(~is_route, path)).alias("first_exit"),
        count_if(~is_route).alias("exit_count"),
    )
    joined = skew_safe_join(
        paths.filter(~is_route),
        outgoing.withColumnRenamed("node", "target"),
        ["target"],
    )
    zero_step = struct(lit(0).alias("hops"), "target")
    next_step = when(col("exit_count") > 1, zero_step).otherwise(col("first_exit"))
    candidates = joined.select(
        "node",
        inline(
            array(_extend_path(col("best_route"), True), _extend_path(next_step, False))
        ),
    ).filter(col("node") != col("target"))

    known_routes = paths.filter(is_route).select(
        *candidates.columns, lit(False).alias("is_new")
    )
    # Keep the shortest route per node and the shortest incomplete path per (node, target).
    return (
        known_routes.unionByName(candidates.withColumn("is_new", lit(True)))
        .groupBy("node", "is_route", when(~is_route, col("target")).alias("via"))
        .agg(F.min(struct("hops", "target", "is_new")).alias("best"))
        .select("node", "is_route", "best.*")
    )


def _extend_path(step: Column, is_route: bool) -> Column:
    return struct(
        (col("hops") + step["hops"]).alias("hops"),
        step["target"].alias("target"),
        lit(is_route).alias("is_route"),
    )
