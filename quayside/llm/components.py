"""Connected components using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quayside.operators.joins import skew_safe_join
from quayside.session import IterationMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for two-column ``edges``.

    The smallest node of each component and isolated nodes are omitted, as each is its own component
    id. Edges are undirected; self-loops, duplicates and edges with a null endpoint are ignored.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never
    grows, a chain of n nodes takes about log2(n) iterations, and adjacency lists are never
    collected. Each iteration's output replaces the previous one in the shared folder.
    """
    src, dst = col("one"), col("other")
    materializer = IterationMaterializer("components")
    parent_edges = materializer.store(
        edges.toDF("one", "other")
        .filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materializer.store(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        skew_safe_join(edges, _min_parents(edges), ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return node_stats.filter("is_child = 1 AND n > 1").count() == 0
