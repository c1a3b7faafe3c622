"""Read-only audits of a cloud inventory against ingress, tagging and expiry rules."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    size,
    when,
)

from quayside.functions.tags import is_expired, missing_tags, tag_keys, tag_value
from quayside.functions.text import empty_to_null
from quayside.functions.times import utc_literal
from quayside.operators.ranking import top_k_per_group
from quayside.reports.exposure import open_groups

MACHINE_KINDS = ("machine",)
DATABASE_KINDS = ("db_cluster", "db_instance")
VIOLATION_REASONS = ("OPEN_INGRESS", "NO_TAGS", "EXPIRED", "MISSING_TAGS")
NO_OWNER = "(none)"

# States in which a compute cluster accepts jobs, and the range of plausible creation timestamps.
USABLE_CLUSTER_STATES = ("STARTING", "BOOTSTRAPPING", "RUNNING", "WAITING")
VALID_CREATION_RANGE = (datetime(2000, 1, 1), datetime(3000, 1, 1))


def filter_active_resources(
    inventory: DataFrame, kinds: Collection[str] = MACHINE_KINDS + DATABASE_KINDS
) -> DataFrame:
    """Return running machines and available databases.

    ``aurora`` instances are excluded because they are audited at the cluster level.
    """
    kind = col("resource_kind")
    state = col("resource_state")
    is_standalone = (kind == "db_instance") & ~col("db_engine").eqNullSafe("aurora")
    is_active = ((kind == "machine") & (state == "running")) | (
        ((kind == "db_cluster") | is_standalone) & (state == "available")
    )
    return inventory.filter(kind.isin(list(kinds)) & is_active)


def audit_compliance(
    inventory: DataFrame,
    now: datetime,
    kinds: Collection[str] = MACHINE_KINDS + DATABASE_KINDS,
) -> DataFrame:
    """Return ``resource_id, reason, resource_kind, region_name`` for each violation.

    Only active resources are audited. ``OPEN_INGRESS`` suppresses all other reasons. A machine
    with a null tag list is reported only as ``NO_TAGS``. Otherwise, ``EXPIRED`` and
    ``MISSING_TAGS`` can both apply.
    """
    findings = _flag_violations(
        inventory, now, kinds, col("resource_kind"), col("region_name")
    )
    reasons = array(*[when(col(reason), reason) for reason in VIOLATION_REASONS])
    return findings.select(
        "resource_id", explode(reasons).alias("reason"), "resource_kind", "region_name"
    ).dropna(subset="reason")


def count_violations_by_owner(inventory: DataFrame, now: datetime) -> DataFrame:
    """Count audited and non-compliant resources per owner tag, with a breakdown by reason."""
    owner = coalesce(
        empty_to_null(lower(tag_value("resource_tags", "owner"))), lit(NO_OWNER)
    )
    return (
        _flag_violations(
            inventory, now, MACHINE_KINDS + DATABASE_KINDS, owner.alias("owner_name")
        )
        .groupBy("owner_name")
        .agg(
            count("*").alias("audited_count"),
            count_if(greatest(*VIOLATION_REASONS)).alias("violating_count"),
            *[
                count_if(reason).alias(f"{reason.lower()}_count")
                for reason in VIOLATION_REASONS
            ],
        )
    )


def build_missing_tag_report(inventory: DataFrame) -> DataFrame:
    """Return ``tag_keys`` and ``missing_keys`` for each active resource missing a required tag."""
    return (
        filter_active_resources(inventory)
        .select(
            "resource_id",
            tag_keys("resource_tags").alias("tag_keys"),
            missing_tags("resource_tags").alias("missing_keys"),
        )
        .filter(size("missing_keys") > 0)
    )


def get_latest_active_clusters(
    inventory: DataFrame,
    states: Collection[str] = USABLE_CLUSTER_STATES,
    created_range: tuple[datetime, datetime] = VALID_CREATION_RANGE,
) -> DataFrame:
    """Return the latest active compute cluster per region and name, breaking ties by lowest ID."""
    group_keys = ["region_name", "resource_name"]
    active_clusters = inventory.filter(
        (col("resource_kind") == "compute_cluster")
        & col("resource_name").isNotNull()
        & col("resource_state").isin(list(states))
        & col("created_at").between(*map(utc_literal, created_range))
    ).select(*group_keys, "resource_id", "resource_state", "created_at")
    return top_k_per_group(
        active_clusters, group_keys, [desc("created_at"), "resource_id"], 1
    ).drop("rank")


def _flag_violations(
    inventory: DataFrame, now: datetime, kinds: Collection[str], *extra_columns: Column
) -> DataFrame:
    """Return one row per active resource, with a boolean column for each of ``VIOLATION_REASONS``.

    Tag rules are evaluated before joining to the open security groups, so the flags are shuffled
    instead of the tag arrays.
    """
    tags = col("resource_tags")
    has_no_tags = tags.isNull() & col("resource_kind").isin(*MACHINE_KINDS)
    tag_rules = {
        "NO_TAGS": has_no_tags,
        "EXPIRED": is_expired(tags, now),
        "MISSING_TAGS": ~has_no_tags & (size(missing_tags(tags)) > 0),
    }
    flagged = filter_active_resources(inventory, kinds).select(
        "resource_id",
        *extra_columns,
        *[rule.alias(name) for name, rule in tag_rules.items()],
        "group_ids",
    )
    resource_columns = flagged.drop("group_ids").columns
    return (
        flagged.select(*resource_columns, explode_outer("group_ids").alias("group_id"))
        .join(
            open_groups(inventory).withColumn("is_open", lit(True)), "group_id", "left"
        )
        .groupBy(resource_columns)
        .agg((count("is_open") > 0).alias("OPEN_INGRESS"))
        .withColumns({name: col(name) & ~col("OPEN_INGRESS") for name in tag_rules})
    )
