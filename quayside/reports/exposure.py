"""Find cloud resources exposed to the internet, directly or through security group references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    exists,
    explode,
    sort_array,
    struct,
)

from quayside.operators.graph import find_nearest_goal
from quayside.operators.joins import skew_safe_join

ANY_IPV4_CIDR = "0.0.0.0/0"


def open_groups(inventory: DataFrame, cidr: str = ANY_IPV4_CIDR) -> DataFrame:
    """Return the ``group_id`` of each security group with an ingress rule for exactly ``cidr``."""
    allows_cidr = exists(
        "ip_permissions", lambda rule: array_contains(rule["ip_ranges"], cidr)
    )
    return _get_security_groups(inventory).filter(allows_cidr).select("group_id")


def find_open_ingress(
    inventory: DataFrame, extra_columns: Sequence[str] = (), cidr: str = ANY_IPV4_CIDR
) -> DataFrame:
    """Find resources in open security groups, with ``extra_columns`` and sorted ``open_groups``."""
    return (
        _get_group_attachments(inventory, *extra_columns)
        .join(open_groups(inventory, cidr), "group_id", "left_semi")
        .groupBy("resource_id", *extra_columns)
        .agg(sort_array(collect_set("group_id")).alias("open_groups"))
    )


def find_indirect_exposure(
    inventory: DataFrame, cidr: str = ANY_IPV4_CIDR
) -> DataFrame:
    """Find resources transitively reachable from an open security group through ingress rules.

    ``hops`` is the shortest path length (0 for a resource in an open group), and
    ``entry_group`` is the open group on that path.
    """
    edges = (
        _get_security_groups(inventory)
        .select(
            col("group_id").alias("node"),
            explode("ip_permissions.source_groups").alias("listed"),
        )
        .select("node", explode("listed").alias("target"))
    )
    distances = find_nearest_goal(edges, open_groups(inventory, cidr).toDF("node"))
    attachments = _get_group_attachments(inventory).withColumnRenamed(
        "group_id", "node"
    )
    return (
        skew_safe_join(attachments, distances, ["node"])
        .groupBy("resource_id")
        .agg(F.min(struct("hops", col("goal").alias("entry_group"))).alias("nearest"))
        .select("resource_id", "nearest.*")
    )


def _get_security_groups(inventory: DataFrame) -> DataFrame:
    return inventory.filter(col("resource_kind") == "security_group").select(
        col("resource_id").alias("group_id"), "ip_permissions"
    )


def _get_group_attachments(inventory: DataFrame, *extra_columns: str) -> DataFrame:
    return inventory.select(
        "resource_id", *extra_columns, explode("group_ids").alias("group_id")
    )
