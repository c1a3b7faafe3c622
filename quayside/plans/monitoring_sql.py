"""DuckDB SQL equivalents of the monitoring queries."""


def _samples(namespace: str, **dimensions: str) -> str:
    dimension_columns = ", ".join(
        f"[d.dim_value FOR d IN dimensions IF d.dim_name = '{name}'][1] AS {column}"
        for column, name in dimensions.items()
    )
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in dimensions)
    return f"""(
        SELECT * FROM (
            SELECT {dimension_columns}, metric_name, metric_value, ts,
                   time_bucket(INTERVAL 5 MINUTE, ts) AS period_start
            FROM metric_points
            WHERE metric_namespace = '{namespace}' AND isfinite(metric_value)
              AND len(dimensions) = 2
        ) WHERE {not_null_filter}
    )"""


_DOMAIN_SAMPLES = _samples("AWS/ES", client_id="ClientId", domain_name="DomainName")
_NODE_SAMPLES = _samples("Cluster/Node", cluster_name="ClusterName", node_id="NodeId")

HEALTH_DASHBOARD = f"""
SELECT client_id, domain_name, metric_name, period_start, statistic,
       CASE statistic WHEN 'Maximum' THEN max(metric_value) WHEN 'Sum' THEN sum(metric_value)
            ELSE avg(metric_value) END AS stat_value,
       count(*) AS sample_count
FROM {_DOMAIN_SAMPLES} JOIN (VALUES
    ('ClusterIndexWritesBlocked', 'Maximum'), ('Nodes', 'Maximum'), ('FreeStorageSpace', 'Sum'),
    ('AutomatedSnapshotFailure', 'Maximum'), ('KibanaHealthyNodes', 'Average'),
    ('SearchableDocuments', 'Average'), ('CPUUtilization', 'Maximum')
) shown(metric_name, statistic) USING (metric_name)
GROUP BY client_id, domain_name, metric_name, period_start, statistic
"""

HOURLY_NODE_STATISTICS = f"""
SELECT cluster_name, node_id, metric_name, date_trunc('hour', ts) AS period_start,
       if(metric_name = 'cpu_percent', 'Average', 'Maximum') AS statistic,
       if(metric_name = 'cpu_percent', avg(metric_value), max(metric_value)) AS stat_value,
       count(*) AS sample_count
FROM {_NODE_SAMPLES} WHERE metric_name IN ('cpu_percent', 'memory_percent')
GROUP BY 1, 2, 3, 4
"""

STATUS_SERIES = f"""
SELECT client_id, domain_name, period_start,
       sum(metric_value) FILTER (metric_name = 'ClusterStatus.green') AS green,
       sum(metric_value) FILTER (metric_name = 'ClusterStatus.yellow') AS yellow,
       sum(metric_value) FILTER (metric_name = 'ClusterStatus.red') AS red
FROM {_DOMAIN_SAMPLES}
WHERE metric_name IN ('ClusterStatus.green', 'ClusterStatus.yellow', 'ClusterStatus.red')
GROUP BY ALL
"""

NODE_USAGE = f"""
SELECT cluster_name, node_id, period_start,
       avg(metric_value) FILTER (metric_name = 'cpu_percent') AS cpu_avg,
       max(metric_value) FILTER (metric_name = 'cpu_percent') AS cpu_max,
       avg(metric_value) FILTER (metric_name = 'memory_percent') AS memory_avg,
       max(metric_value) FILTER (metric_name = 'memory_percent') AS memory_max
FROM {_NODE_SAMPLES} WHERE metric_name IN ('cpu_percent', 'memory_percent')
GROUP BY ALL
"""

STORAGE_FORECAST = f"""
SELECT client_id, domain_name, count(*) AS sample_count,
       regr_slope(metric_value, elapsed) AS change_per_hour,
       regr_intercept(metric_value, elapsed) AS level_now,
       regr_intercept(metric_value, elapsed - 24) AS level_next_day
FROM (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-10 16:00:00')) / 3.6e9 AS elapsed
    FROM {_DOMAIN_SAMPLES} WHERE metric_name = 'FreeStorageSpace'
)
GROUP BY client_id, domain_name HAVING count(DISTINCT ts) > 1
"""

METRIC_ALERTS = f"""
WITH periods AS (
    SELECT client_id, domain_name, period_start, count(*) AS samples,
           epoch(period_start)::BIGINT // 300 - row_number() OVER (
               PARTITION BY client_id, domain_name ORDER BY period_start
           ) AS run
    FROM {_DOMAIN_SAMPLES} WHERE metric_name = 'ClusterStatus.red' AND metric_value >= 1
    GROUP BY client_id, domain_name, period_start
)
SELECT client_id, domain_name, min(period_start) AS alert_start,
       max(period_start) + INTERVAL 5 MINUTE AS alert_end, sum(samples)::BIGINT AS red_samples
FROM periods GROUP BY client_id, domain_name, run
"""
