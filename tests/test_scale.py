"""Query plan properties that determine whether jobs scale on a large cluster."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    spark_partition_id,
    timestamp_add,
    when,
)

from quayside.operators import joins
from quayside.operators.joins import skew_safe_join
from quayside.operators.partitioning import (
    rebalance_for_write,
    repartition_for_parallelism,
)
from quayside.operators.ranking import latest_per_key, sort_rows, top_k_per_group
from quayside.plans import files, inventory, monitoring, search
from quayside.search.analysis import StandardAnalyzer
from quayside.search.index import build_index
from quayside.search.scoring import search as search_index
from quayside.search.trending import get_trending_per_request
from quayside.session import scoped_settings
from tests.support import physical_plan, table

NUM_ROWS = 90_000
# Lower the thresholds so that a few megabytes are planned like terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0."""
    with scoped_settings(spark, LARGE_SCALE_CONF):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def metric_values(df, name: str) -> list[int]:
    """Execute the plan and return the named metric for every operator."""

    def collect_metric(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_metric(node.plan())
        metric = node.metrics().get(name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return sum(
            (collect_metric(children.apply(index)) for index in range(children.size())),
            [node_value],
        )

    df.collect()
    return collect_metric(df._jdf.queryExecution().executedPlan())


def max_operator_output_rows(df) -> int:
    """Execute the plan and return the largest output row count of any operator."""
    return max(metric_values(df, "numOutputRows"))


def count_shuffled_rows(df) -> int:
    """Execute the plan and return the total number of shuffle records written."""
    return sum(metric_values(df, "shuffleRecordsWritten"))


def test_skew_safe_join_splits_hot_key_when_joining_aggregate(skewed):
    latest_df = latest_per_key(skewed.toDF("latest", "key"), ["key"], ["latest"])
    assert max_partition_fraction(skewed.join(latest_df, "key")) > 0.33
    assert max_partition_fraction(skew_safe_join(skewed, latest_df, ["key"])) < 0.1


def test_sort_balances_partitions_with_hot_key_and_duplicates(spark, skewed):
    assert max_partition_fraction(sort_rows(skewed, "key")) < 0.1
    # Duplicate rows compress so well that AQE would coalesce their small range partitions.
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_fraction(skewed.select("key").orderBy("key")) > 0.33
        assert max_partition_fraction(sort_rows(skewed.select("key"), "key")) < 0.1


def test_rebalance_splits_skewed_output_partition_across_tasks(skewed):
    assert max_partition_fraction(rebalance_for_write(skewed, ["key"])) < 0.1


def test_groups_are_partially_reduced_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        physical_plan(top_k_per_group(skewed, ["key"], ["id"], 25)),
    )
    assert re.search(
        r"Exchange.*\n.*partial_max_by",
        physical_plan(latest_per_key(skewed, ["key"], ["id"])),
    )


def test_only_mid_sized_input_is_repartitioned(spark):
    has_shuffle = [
        "Exchange" in physical_plan(repartition_for_parallelism(spark.range(n), "id"))
        for n in (10, 10**6, 10**13)
    ]
    assert has_shuffle == [False, True, False]


def test_common_term_does_not_cause_cartesian_product(spark, tmp_path):
    num_docs = 3_000
    documents_df = spark.range(num_docs).select(
        col("id").alias("doc_id"), format_string("the soap w%d", "id").alias("text")
    )
    index = build_index(documents_df, ["text"], StandardAnalyzer(), tmp_path)
    hits_df = search_index(index, documents_df.toDF("request_id", "q"), "q", 10)
    assert max_operator_output_rows(hits_df) < 30 * num_docs
    assert hits_df.count() == 10 * num_docs


def test_long_queries_scale_linearly_with_query_count(spark, tmp_path):
    def measure_peak_rows(num_docs):
        unique_terms = [
            format_string(f"w%dx{position}", "id") for position in range(32)
        ]
        texts_df = spark.range(num_docs).select(
            "id", concat_ws(" ", lit("the"), *unique_terms)
        )
        index = build_index(
            texts_df.toDF("doc_id", "text"), ["text"], StandardAnalyzer(), tmp_path
        )
        return max_operator_output_rows(
            search_index(index, texts_df.toDF("request_id", "q"), "q", 10)
        )

    assert measure_peak_rows(1_400) < 2.1 * measure_peak_rows(700)


def test_search_prunes_unmatched_rows_before_shuffle(spark, tmp_path):
    num_docs = 5_000
    documents_df = spark.range(num_docs).selectExpr(
        "id AS doc_id", "printf('the w%d x%d', id, id) AS text"
    )
    index = build_index(documents_df, ["text"], StandardAnalyzer(), tmp_path)
    queries_df = spark.range(3).selectExpr("printf('w%d x%d', id, id) AS q")
    with scoped_settings(spark, LARGE_SCALE_CONF):
        for details_df in (None, documents_df):
            hits_df = search_index(index, queries_df, "q", 10, details_df)
            assert count_shuffled_rows(hits_df) < num_docs / 10
            assert sorted(hit.doc_id for hit in hits_df.collect()) == ["0", "1", "2"]


def test_two_term_query_shuffles_each_partial_match_once(spark, tmp_path):
    num_terms, docs_per_term = 20, 200
    documents_df = spark.range(num_terms * docs_per_term).selectExpr(
        "id AS doc_id", f"printf('w%d', id % {num_terms}) AS text"
    )
    index = build_index(documents_df, ["text"], StandardAnalyzer(), tmp_path)
    min_doc_ids = [
        min(map(str, range(term, num_terms * docs_per_term, num_terms)))
        for term in range(num_terms)
    ]
    expected = [
        (f"w{a} w{b}", min(min_doc_ids[a], min_doc_ids[b]))
        for a, b in combinations(range(num_terms), 2)
    ]
    with scoped_settings(spark, LARGE_SCALE_CONF):
        hits_df = search_index(
            index, table(spark, expected, "q string, best string").select("q"), "q", 1
        )
        assert count_shuffled_rows(hits_df) < 1.5 * len(expected) * docs_per_term
    assert sorted((hit.q, hit.doc_id) for hit in hits_df.collect()) == sorted(expected)


def test_prefilter_keeps_all_matches_and_bounds_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_BUCKETS", 64)
    df = spark.range(5_000).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id for row in joins.prefilter(df, spark.range(3), ["id"]).collect()
    }
    assert {0, 1, 2} <= candidate_ids and len(candidate_ids) < 500
    all_matched_df = joins.prefilter(df, spark.range(NUM_ROWS), ["id"])
    assert len(all_matched_df.collect()) == 5_000 and 64 in metric_values(
        all_matched_df, "numOutputRows"
    )


@pytest.mark.parametrize("microseconds_apart", [0, 400])
def test_trending_scales_linearly_for_subsecond_burst(spark, microseconds_apart):
    def measure_peak_rows(num_events):
        def build_timestamp_expr(interval_micros):
            return f"timestampadd(MICROSECOND, id * {interval_micros}, TIMESTAMP_NTZ '2024-01-10')"

        df = spark.range(num_events).selectExpr(
            "'guest' AS user_name",
            "string(id) AS product_name",
            f"{build_timestamp_expr(microseconds_apart)} AS logged_at",
            f"{build_timestamp_expr(401)} AS requested_at",
        )
        return max_operator_output_rows(
            get_trending_per_request(df, df.select("user_name", "requested_at"))
        )

    assert measure_peak_rows(2_000) < 2.4 * measure_peak_rows(1_000)


def single_user_rankings(spark, span_seconds):
    """Rank 2,000 products for 5,000 requests over ``NUM_ROWS`` events, all within ``span_seconds``."""

    def make_single_user_df(num_rows, time_column):
        timestamp = expr(
            f"timestampadd(SECOND, id * 7919 % {span_seconds}, TIMESTAMP_NTZ '2024-01-10')"
        )
        return spark.range(num_rows).withColumns(
            {"user_name": lit("guest"), time_column: timestamp}
        )

    skewed_product_id = floor(F.pow(2000, pmod(F.hash("id"), lit(10_000)) / 10_000))
    events_df = make_single_user_df(NUM_ROWS, "logged_at").withColumn(
        "product_name", skewed_product_id.cast("string")
    )
    unique_timestamp = timestamp_add("MICROSECOND", "id", "requested_at")
    requests_df = make_single_user_df(5_000, "requested_at").withColumn(
        "requested_at", unique_timestamp
    )
    return get_trending_per_request(events_df, requests_df)


def test_trending_does_not_cross_join_hot_user_requests_with_events(spark):
    assert max_operator_output_rows(single_user_rankings(spark, 36_000)) < 3 * NUM_ROWS


def test_trending_does_not_cross_join_burst_requests_with_products(spark):
    assert max_operator_output_rows(single_user_rankings(spark, 300)) < 3 * NUM_ROWS


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (search.trending_products, "GreaterThanOrEqual(logged_at", "search_word"),
        (monitoring.node_usage, "EqualTo(metric_namespace,Cluster/Node)", None),
        (
            inventory.first_active,
            "EqualTo(resource_kind,compute_cluster)",
            "resource_tags",
        ),
        (files.count_files, "StringStartsWith(file_path,live/)", "file_bytes"),
        (files.read_bulk, "StringStartsWith(file_path,live/bulk/)", "text_encoding"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, smallest_tables, query, pushed, unread
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(query(spark, smallest_tables))
    assert pushed in plan and (unread is None or unread not in plan)
