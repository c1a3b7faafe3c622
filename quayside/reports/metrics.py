"""Time series, percentiles and trends from monitoring samples.

Data points have the columns ``metric_namespace, metric_name, dimensions, ts, metric_value``. Null
and non-finite values are always ignored; duplicate and late-arriving samples are included.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    get,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from quayside.functions.columns import map_lookup
from quayside.functions.numbers import is_finite
from quayside.functions.times import HOUR, floor_time, seconds_since

PERIOD = timedelta(minutes=5)

# The statistic displayed for each dashboard metric.
DASHBOARD_STATISTICS = {
    "ClusterIndexWritesBlocked": "Maximum",
    "Nodes": "Maximum",
    "FreeStorageSpace": "Sum",
    "AutomatedSnapshotFailure": "Maximum",
    "KibanaHealthyNodes": "Average",
    "SearchableDocuments": "Average",
    "CPUUtilization": "Maximum",
}
STATUS_METRICS = {
    "green": "ClusterStatus.green",
    "yellow": "ClusterStatus.yellow",
    "red": "ClusterStatus.red",
}
USAGE_METRICS = {"cpu": "cpu_percent", "memory": "memory_percent"}
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_AGGREGATES = {"Sum": F.sum, "Average": avg, "Maximum": F.max, "Minimum": F.min}


@dataclass(frozen=True)
class MetricScope:
    """The namespace and exact dimension set (keyed by output column) that identify a series."""

    namespace: str
    dimensions: Mapping[str, str]

    @property
    def keys(self) -> list[str]:
        return list(self.dimensions)

    def samples(self, points: DataFrame, metrics: Collection[str]) -> DataFrame:
        """Return this scope's samples for ``metrics``, with one column per dimension.

        Points with extra dimensions belong to a finer-grained series and are excluded.
        """
        return (
            points.filter(col("metric_namespace") == self.namespace)
            .filter(col("metric_name").isin(list(metrics)) & is_finite("metric_value"))
            .filter(array_size("dimensions") == len(self.dimensions))
            .select(
                *[
                    self._value_of(name).alias(key)
                    for key, name in self.dimensions.items()
                ],
                "metric_name",
                "ts",
                "metric_value",
            )
            .dropna(subset=self.keys)
        )

    def _value_of(self, name: str) -> Column:
        # Check each index explicitly; a higher-order function would break whole-stage codegen.
        dims = [get("dimensions", index) for index in range(len(self.dimensions))]
        return coalesce(
            *[when(dim["dim_name"] == name, dim["dim_value"]) for dim in dims]
        )


SEARCH_DOMAINS = MetricScope(
    "AWS/ES", {"client_id": "ClientId", "domain_name": "DomainName"}
)
CLUSTER_NODES = MetricScope(
    "Cluster/Node", {"cluster_name": "ClusterName", "node_id": "NodeId"}
)


def compute_metric_statistics(
    points: DataFrame,
    scope: MetricScope = SEARCH_DOMAINS,
    statistics: Mapping[str, str] = DASHBOARD_STATISTICS,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Compute ``stat_value`` and ``sample_count`` per series and period.

    ``statistics`` maps each metric to the statistic used to aggregate it.
    """
    statistic = map_lookup("metric_name", statistics)
    agg_exprs = [
        when(statistic == name, _AGGREGATES[name]("metric_value"))
        for name in sorted(set(statistics.values()))
    ]
    return (
        scope.samples(points, statistics)
        .groupBy(
            *scope.keys, "metric_name", floor_time("ts", period).alias("period_start")
        )
        .agg(
            statistic.alias("statistic"),
            coalesce(*agg_exprs).alias("stat_value"),
            count("*").alias("sample_count"),
        )
    )


def compute_status_series(points: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """Pivot green, yellow and red status sums per search domain and period; null if no samples."""
    sums = [
        F.sum(_value_for_metric(metric)).alias(status)
        for status, metric in STATUS_METRICS.items()
    ]
    return _pivot_metrics(points, SEARCH_DOMAINS, STATUS_METRICS.values(), period, sums)


def compute_node_usage(points: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """Compute mean and peak CPU and memory usage per node and period; null if no samples."""
    agg_exprs = [
        agg_func(_value_for_metric(metric)).alias(f"{resource}_{label}")
        for resource, metric in USAGE_METRICS.items()
        for label, agg_func in (("avg", avg), ("max", F.max))
    ]
    return _pivot_metrics(
        points, CLUSTER_NODES, USAGE_METRICS.values(), period, agg_exprs
    )


def compute_hourly_percentiles(
    points: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate each metric's hourly quantiles across the fleet using mergeable sketches.

    Each estimate is an observed value whose rank is off by at most ``rank_error * sample_count``.
    """
    estimates = percentile_approx(
        "metric_value", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        points.filter(is_finite("metric_value"))
        .groupBy(
            "metric_namespace",
            "metric_name",
            floor_time("ts", HOUR).alias("hour_start"),
        )
        .agg(count("*").alias("sample_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def forecast_storage(points: DataFrame, now: datetime) -> DataFrame:
    """Predict each search domain's free storage at ``now`` and a day later by linear regression.

    Domains with fewer than two distinct timestamps are omitted. Predictions can be negative.
    """
    hours = seconds_since("ts", now).cast("double") / HOUR.total_seconds()
    slope = regr_slope("metric_value", "hours")
    intercept = regr_intercept("metric_value", "hours")
    return (
        SEARCH_DOMAINS.samples(points, ["FreeStorageSpace"])
        .withColumn("hours", hours)
        .groupBy(SEARCH_DOMAINS.keys)
        .agg(
            count("*").alias("sample_count"),
            slope.alias("change_per_hour"),
            intercept.alias("level_now"),
            (intercept + 24 * slope).alias("level_next_day"),
            (F.min("ts") < F.max("ts")).alias("has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )


def _value_for_metric(metric: str) -> Column:
    return when(col("metric_name") == metric, col("metric_value"))


def _pivot_metrics(
    points: DataFrame,
    scope: MetricScope,
    metrics: Collection[str],
    period: timedelta,
    agg_exprs: list[Column],
) -> DataFrame:
    period_start = floor_time("ts", period).alias("period_start")
    return (
        scope.samples(points, metrics)
        .groupBy(*scope.keys, period_start)
        .agg(*agg_exprs)
    )
