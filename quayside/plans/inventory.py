"""Audits of the cloud inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import tags
from quayside.plans import NOW
from quayside.reports import compliance, exposure
from quayside.sources.tables import read_table


def machine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running machines that violate the ingress, tag or expiry rules, with the reasons."""
    violations = compliance.audit_compliance(
        _read_inventory(spark, data_dir), NOW, compliance.MACHINE_KINDS
    )
    return violations.drop("resource_kind")


def database_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return available databases that violate the ingress, tag or expiry rules, with the reasons."""
    return compliance.audit_compliance(
        _read_inventory(spark, data_dir), NOW, compliance.DATABASE_KINDS
    )


def compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report machine and database violations together, in a single pass."""
    return compliance.audit_compliance(_read_inventory(spark, data_dir), NOW)


def violations_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per owner tag to show who is responsible for remediation."""
    return compliance.count_violations_by_owner(_read_inventory(spark, data_dir), NOW)


def active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines and databases that are active and therefore audited."""
    active = compliance.filter_active_resources(_read_inventory(spark, data_dir))
    return active.select("resource_id", "resource_kind", "region_name", "db_engine")


def missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required tags missing from each active resource."""
    return compliance.build_missing_tag_report(_read_inventory(spark, data_dir))


def tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's tag keys in the normalized form used by the compliance rules."""
    return _read_inventory(spark, data_dir).select(
        "resource_id", tags.tag_keys("resource_tags").alias("tag_keys")
    )


def is_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each resource is past its expiry date, regardless of its state."""
    expired = tags.is_expired("resource_tags", NOW)
    return _read_inventory(spark, data_dir).select(
        "resource_id", expired.alias("is_expired")
    )


def open_ingress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources open to ingress from any address, with the offending security groups."""
    return exposure.find_open_ingress(
        _read_inventory(spark, data_dir), ["resource_kind", "resource_state"]
    )


def indirect_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's distance from an open security group via group-to-group rules."""
    return exposure.find_indirect_exposure(_read_inventory(spark, data_dir))


def first_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active compute cluster for each cluster name, for jobs to use."""
    return compliance.get_latest_active_clusters(_read_inventory(spark, data_dir))


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cloud_resources")
