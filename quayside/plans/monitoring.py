"""Dashboard, forecast and alert queries over metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.times import HOUR
from quayside.plans import NOW
from quayside.reports import metrics
from quayside.session import new_work_dir
from quayside.sources.tables import read_table, table_path
from quayside.streaming.runtime import StreamRun
from quayside.streaming.topics import stream_table
from quayside.streaming.trackers import RedAlertTracker

_POINTS = "metric_points"


def health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's configured statistic per search domain and five-minute window."""
    return metrics.compute_metric_statistics(read_table(spark, data_dir, _POINTS))


def hourly_node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average CPU usage and peak memory usage per cluster node."""
    statistics = {"cpu_percent": "Average", "memory_percent": "Maximum"}
    points = read_table(spark, data_dir, _POINTS)
    return metrics.compute_metric_statistics(
        points, metrics.CLUSTER_NODES, statistics, HOUR
    )


def status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the green, yellow and red status metrics per search domain and time window."""
    return metrics.compute_status_series(read_table(spark, data_dir, _POINTS))


def node_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory usage per cluster node and time window."""
    return metrics.compute_node_usage(read_table(spark, data_dir, _POINTS))


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's hourly median and tail percentiles across the fleet."""
    return metrics.compute_hourly_percentiles(read_table(spark, data_dir, _POINTS))


def storage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each search domain's free storage one day ahead from its linear trend."""
    return metrics.forecast_storage(read_table(spark, data_dir, _POINTS), NOW)


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and emit one alert per contiguous period of red status."""
    work_dir = new_work_dir(spark, "metric-alerts")
    tracker = RedAlertTracker(spark, work_dir)
    points = stream_table(spark, table_path(data_dir, _POINTS))
    tracker.follow(points, StreamRun(f"{work_dir}/checkpoint"))
    return tracker.read()
