"""Test operational report rules using synthetic data and manually computed expected results."""

import math

import pytest

from quayside.reports import compliance, exposure, metrics, rosters, weather
from tests.support import assert_rows, at, table

NOW = at("2024-01-10 16:00")
INVENTORY_SCHEMA = (
    "resource_id string, resource_kind string, resource_state string, db_engine string, "
    "group_ids array<string>, resource_tags array<struct<tag_key: string, tag_value: string>>, "
    "ip_permissions array<struct<ip_ranges: array<string>, source_groups: array<string>>>, "
    "region_name string"
)
METRIC_POINT_SCHEMA = (
    "metric_namespace string, metric_name string, "
    "dimensions array<struct<dim_name: string, dim_value: string>>, "
    "ts timestamp_ntz, metric_value double"
)
MEMBER_SCHEMA = "email string, team string, contact_name string, is_exempt boolean"
DOMAIN_DIMENSIONS = [("DomainName", "d"), ("ClientId", "c")]


def machine(resource_id, tags, group_ids=None, state="running"):
    return resource_id, "machine", state, None, group_ids, tags, None, "east"


def database_row(resource_id, tags, engine=None, kind="db_instance"):
    return resource_id, kind, "available", engine, [], tags, None, "east"


def group(resource_id, ip_ranges=None, source_groups=None):
    return (
        resource_id,
        "security_group",
        None,
        None,
        None,
        None,
        [None, (ip_ranges, source_groups)],
        "east",
    )


def tags_with_expiry(expiry, key="expiry-date"):
    return [("Name", "x"), (" owner", " Kim"), (key, expiry)]


@pytest.fixture
def inventory(spark):
    rows = [
        group("open", [None, "0.0.0.0/0"]),
        group("nearly", ["0.0.0.0/1", "::/0"], ["open"]),
        machine(
            "open and expired",
            tags_with_expiry("2020-01-01"),
            ["nearly", "open", "open", None],
        ),
        machine("untagged", None, ["unknown"]),
        machine("empty tags", []),
        machine("expires today", tags_with_expiry("2024-01-10"), ["nearly"]),
        machine("expires tomorrow", tags_with_expiry("2024-01-11")),
        machine("old key", tags_with_expiry("2020-01-01", key="old-expiry-date")),
        machine("stopped", None, state="stopped"),
        database_row("untagged database", None),
        database_row("cluster member", None, "aurora"),
        database_row("cluster", tags_with_expiry(""), "aurora", kind="db_cluster"),
    ]
    return table(spark, rows, INVENTORY_SCHEMA)


def test_compliance_rules_and_precedence(inventory):
    assert_rows(
        compliance.audit_compliance(inventory, NOW).select("resource_id", "reason"),
        [
            ("open and expired", "OPEN_INGRESS"),
            ("untagged", "NO_TAGS"),
            ("empty tags", "MISSING_TAGS"),
            ("expires today", "EXPIRED"),
            ("old key", "EXPIRED"),
            ("old key", "MISSING_TAGS"),
            ("untagged database", "MISSING_TAGS"),
            ("cluster", "EXPIRED"),
        ],
    )


def test_resource_with_multiple_violations_is_counted_once(inventory):
    expected = [("kim", 5, 4, 1, 0, 3, 1), ("(none)", 3, 3, 0, 1, 0, 2)]
    assert_rows(compliance.count_violations_by_owner(inventory, NOW), expected)


def test_direct_and_indirect_exposure(inventory):
    assert_rows(exposure.find_open_ingress(inventory), [("open and expired", ["open"])])
    expected = [("open and expired", 0, "open"), ("expires today", 1, "open")]
    assert_rows(exposure.find_indirect_exposure(inventory), expected)


def metric_points_table(spark, *samples):
    rows = [
        ("AWS/ES", name, dimensions, at(f"2024-01-10 {time}"), value)
        for name, dimensions, time, value in samples
    ]
    return table(spark, rows, METRIC_POINT_SCHEMA)


def test_metric_series_requires_exact_dimensions_and_finite_values(spark):
    samples_df = metric_points_table(
        spark,
        ("Nodes", DOMAIN_DIMENSIONS, "13:00", 2.0),
        ("Nodes", DOMAIN_DIMENSIONS[::-1], "13:04:59", 3.0),
        ("Nodes", [*DOMAIN_DIMENSIONS, ("NodeId", "n")], "13:00", 9.0),
        ("Nodes", DOMAIN_DIMENSIONS[:1] * 2, "13:00", 9.0),
        ("Nodes", [DOMAIN_DIMENSIONS[0], ("ClientId", None)], "13:00", 9.0),
        ("Nodes", None, "13:00", 9.0),
        ("Nodes", DOMAIN_DIMENSIONS, "13:00", math.nan),
        ("Nodes", DOMAIN_DIMENSIONS, "13:00", math.inf),
        ("ClusterStatus.red", DOMAIN_DIMENSIONS, "13:05", 0.0),
    )
    expected = [("c", "d", "Nodes", at("2024-01-10 13:00"), "Maximum", 3.0, 2)]
    assert_rows(metrics.compute_metric_statistics(samples_df), expected)
    expected = [("c", "d", at("2024-01-10 13:05"), None, None, 0.0)]
    assert_rows(metrics.compute_status_series(samples_df), expected)


def test_forecast_requires_two_distinct_timestamps_and_can_be_negative(spark):
    samples = [
        ("FreeStorageSpace", DOMAIN_DIMENSIONS, "14:00", value)
        for value in (25.0, 35.0)
    ]
    assert_rows(metrics.forecast_storage(metric_points_table(spark, *samples), NOW), [])
    samples.append(("FreeStorageSpace", DOMAIN_DIMENSIONS, "15:00", 20.0))
    expected = [("c", "d", 3, -10.0, 10.0, -230.0)]
    assert_rows(
        metrics.forecast_storage(metric_points_table(spark, *samples), NOW), expected
    )


def test_digest_covers_current_week_and_applies_exemptions_per_team(spark):
    members = [
        ("early@x", "ops", "김하나 대리", False),
        ("late@x", "ops", "김하나", False),
        ("mi.na@x", "ops", "", False),
        ("mi.na@x", "web", "", True),
        ("done@x", "web", None, False),
    ]
    submissions = [
        ("early@x", at("2024-01-05 00:59:59")),
        ("late@x", NOW),
        ("MI.NA@x", at("2024-01-08")),
        ("done@x", at("2024-01-05 01:00")),
    ]
    digest_df = rosters.build_pending_digest(
        table(spark, members, MEMBER_SCHEMA),
        table(spark, submissions, "email string, ts timestamp_ntz"),
        NOW,
    )
    expected = [
        ("ops", 3, ["na mi", "김하나", "김하나"], "reminder"),
        ("web", 0, [], "all_clear"),
    ]
    assert_rows(digest_df.drop("digest_text"), expected)


def test_weather_advice_requires_exact_category_and_valid_json(spark):
    rain_json = '{"name": "Finim", "weather": [{"main": "Rain"}, {"main": "Clear"}]}'
    responses_df = table(
        spark,
        [(rain_json,), (rain_json.lower(),), (rain_json[:-1],)],
        "msg_value string",
    )
    assert_rows(
        weather.build_weather_messages(responses_df).select("city", "payload"),
        [("Finim", '{"body":"take an umbrella"}'), ("finim", None), (None, None)],
    )
