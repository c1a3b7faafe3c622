"""Test general-purpose operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quayside.operators import (
    aggregates,
    filters,
    joins,
    projections,
    ranking,
    user_functions,
)
from quayside.operators.clustering import grid_kmeans
from quayside.operators.graph import find_nearest_goal
from tests.support import assert_rows, at, table, collect_tuples


def test_clean_cast_handles_special_characters_in_column_names(spark):
    df = table(
        spark,
        [("4 2", " F", "3.7"), ("x", None, None)],
        "`a.b` string, Gender string, `c``d` string",
    )
    assert_rows(
        projections.clean_cast(df, keep=["gender"]), [(42, " F", 3), (None, None, None)]
    )


def test_cast_column_returns_null_for_invalid_values(spark):
    df = table(spark, [("3.7",), ("x",)], "v string")
    assert_rows(projections.cast_column(df, "V", "int"), [(3,), (None,)])
    assert_rows(projections.cast_column(df, "v", "double"), [(3.7,), (None,)])
    with pytest.raises(ValueError, match="no column"):
        projections.cast_column(df, "w", "int")


def test_coerce_digits_infers_type_per_column(spark):
    df = table(
        spark,
        [(" 007\r", "1", None, 1), ("", "-1", " ", 2)],
        "a string, b string, c string, d int",
    )
    coerced_df = projections.coerce_digits(df)
    assert dict(coerced_df.dtypes) == {
        "a": "bigint",
        "b": "string",
        "c": "string",
        "d": "int",
    }
    assert_rows(coerced_df, [(7, "1", None, 1), (None, "-1", None, 2)])


def test_promote_header(spark):
    df = table(
        spark,
        [(3, "1", None), (1, "id", "ID"), (4, "id", "ID"), (2, None, None)],
        "n int, a string, b string",
    )
    promoted_df = projections.promote_header(df, order="n")
    assert promoted_df.columns == ["n", "id", "ID_2"]
    assert_rows(promoted_df, [(2, None, None), (3, "1", None), (4, "id", "ID")])
    assert projections.promote_header(df.limit(0)).columns == df.columns


def test_promote_header_drops_only_first_record_of_each_file(spark, tmp_path):
    for name, text in {"1.csv": "a,b\n1,2\na,b\n", "2.csv": "a,b\na,b\n3,4\n"}.items():
        (tmp_path / name).write_text(text)
    promoted_df = projections.promote_header(spark.read.csv(str(tmp_path)))
    assert_rows(
        promoted_df.select("a", "b"), [("1", "2"), ("a", "b"), ("a", "b"), ("3", "4")]
    )


def test_time_range_is_half_open(spark):
    timestamps = [
        at("2024-01-10 12:59:59.999999"),
        at("2024-01-10 13:00"),
        at("2024-01-10 16:00"),
        None,
    ]
    df = table(spark, [(ts,) for ts in timestamps], "ts timestamp_ntz")
    assert_rows(
        filters.time_range(df, "ts", at("2024-01-11 01:00+09:00"), timedelta(hours=3)),
        [(timestamps[1],)],
    )


def test_lookup_by_id_accepts_list_or_dataframe(spark):
    df = table(spark, [(1, "a"), (2, "b")], "n int, id string")
    assert_rows(filters.lookup_by_id(df, "id", ["b", "c"]), [(2, "b")])
    assert_rows(
        filters.lookup_by_id(
            df, "id", table(spark, [("b",), ("b",), (None,)], "q string")
        ),
        [(2, "b")],
    )


def test_role_permissions_are_additive(spark):
    df = table(
        spark,
        [(1, 9, "x", "s"), (2, 1, "y", "s"), (3, None, "z", "s")],
        "id int, a int, b string, c string",
    )
    high_role = filters.Role("high", "a > 5", ["a"])
    y_role = filters.Role("y", col("b") == "y", ["b", "a"])
    assert_rows(filters.apply_role_permissions(df, [], ["id"]), [])
    assert_rows(filters.apply_role_permissions(df, [high_role], ["id"]), [(1, 9)])
    assert_rows(
        filters.apply_role_permissions(df, [high_role, y_role], ["id"]),
        [(1, 9, "x"), (2, 1, "y")],
    )


def test_join_using_ignores_key_name_case_and_matches_values_exactly(spark):
    left_df = table(
        spark,
        [("1", "f"), ("01", "m"), (None, "n")],
        "customerid string, gender string",
    )
    right_df = table(
        spark,
        [(5, "1"), (5, "1"), (6, " 1"), (7, None)],
        "score int, CustomerID string",
    )
    joined_df = joins.join_using(left_df, right_df, "CUSTOMERID")
    assert joined_df.columns == ["customerid", "gender", "score"]
    assert_rows(joined_df, [("1", "f", 5)] * 2)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "full"])
def test_skew_safe_join_matches_standard_join(spark, how):
    left_df = table(
        spark, [(1, "a"), (1, "b"), (None, "c"), (3, "d")], "k int, l string"
    )
    right_df = table(spark, [(1, "x"), (None, "y"), (2**40, "z")], "k bigint, r string")
    assert_rows(
        joins.skew_safe_join(left_df, right_df, ["k"], how),
        collect_tuples(left_df.join(right_df, ["k"], how)),
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = table(spark, [("old", 1), ("kept", 2)], "v string, k int")
    source_df = table(spark, [(1, None), (3, "new")], "k int, v string")
    upserted_df = joins.upsert(target_df, source_df, ["k"])
    assert_rows(upserted_df, [(None, 1), ("kept", 2), ("new", 3)])
    assert_rows(
        joins.upsert(upserted_df, source_df, ["k"]), collect_tuples(upserted_df)
    )


def test_reconcile_counts_duplicates_and_nulls(spark):
    source_df = table(spark, [("a",), ("a",), (None,), ("b",)], "v string")
    target_df = table(spark, [("a",), ("",), ("b",)], "v string")
    assert_rows(
        joins.reconcile(source_df, target_df), [("a", 2, 1), (None, 1, 0), ("", 0, 1)]
    )
    assert_rows(joins.reconcile(source_df, source_df), [])


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    df = table(
        spark,
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
        "k string, n int, `v.w` string",
    )
    assert_rows(
        ranking.latest_per_key(df, ["k"], ["n"]), [("a", 2, None), (None, 1, "y")]
    )


def test_preview_handles_small_table(spark):
    df = table(spark, [(3,), (1,), (2,)], "n int")
    assert_rows(ranking.preview(df, "n", 2, tail=True), [(1, 2), (2, 3)])
    assert_rows(ranking.preview(df, "n"), [(1, 1), (2, 2), (3, 3)])
    assert_rows(ranking.preview(df.limit(0), "n"), [])


def test_sample_one_per_group_is_deterministic_and_uniform(spark):
    df = table(
        spark, list(itertools.product(range(2000), "abcd")), "team int, name string"
    )
    samples = collect_tuples(ranking.sample_one_per_group(df, "name", 1, ["team"]))
    assert_rows(
        ranking.sample_one_per_group(df.repartition(5), "name", 1, ["team"]), samples
    )
    assert all(
        420 < count < 580 for count in Counter(name for *_, name in samples).values()
    )
    single_team_df = df.filter("team = 0")
    assert {
        ranking.sample_one_per_group(single_team_df, "name", seed).first().name
        for seed in range(20)
    } == set("abcd")


def test_top_terms(spark):
    df = table(
        spark, [("b", 1), ("b", 1), ("", None), ("a", 2), (None, 1)], "s string, n int"
    )
    expected = [
        ("s", 1, "b", 2, 1),
        ("s", 2, "", 1, 1),
        ("n", 1, "1", 3, 0),
        ("n", 2, "2", 1, 0),
    ]
    assert_rows(aggregates.top_terms(df, ["s", "n"], size=2), expected)


def test_approx_distinct_counts_empty_strings_but_not_nulls(spark):
    df = table(
        spark,
        [("x", ""), ("x", "a"), ("y", "a"), ("z", None)],
        "day string, user string",
    )
    expected = [("x", 2, 2), ("y", 1, 1), ("z", 1, 0), ("all", 4, 2)]
    assert_rows(
        aggregates.approx_distinct_with_total(df, "day", {"users": "user"}), expected
    )
    assert_rows(
        aggregates.approx_distinct_with_total(df.limit(0), "day", {"users": "user"}),
        [("all", 0, 0)],
    )


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).select(
        (col("id") % 2).cast("string").alias("day"), (col("id") % 200_001).alias("v")
    )
    for *_, estimate in collect_tuples(
        aggregates.approx_distinct_with_total(df, "day", {"values": "v"})
    ):
        assert estimate == pytest.approx(200_001, rel=0.05)


def test_frequent_values_meets_error_bounds_on_sketch_overflow(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 3000, "hot")
        .when(bucket < 3050, "at the bar")
        .when(bucket < 3089, "just under")
    )
    df = spark.range(1_000_000, numPartitions=40).select(
        value.otherwise(col("id").cast("string")).alias("v")
    )
    estimated_counts = {
        value: count
        for value, count, _ in collect_tuples(
            aggregates.frequent_values(df, "v", 0.005, 0.001)
        )
    }
    assert estimated_counts == {
        "hot": pytest.approx(300_000, abs=1000),
        "at the bar": pytest.approx(5000, abs=1000),
    }


def test_frequent_values_is_empty_for_all_null_column(spark):
    nulls_df = table(spark, [(None,)], "v string")
    assert_rows(aggregates.frequent_values(nulls_df, "v", 0.005, 0.001), [])


def test_apply_udf_and_flat_map(spark):
    df = table(spark, [("a b", 2), (None, 0), ("c", 50_000)], "s string, n int")
    assert_rows(
        user_functions.apply_udf(df, ["s"], len, "int"),
        [(3, 2), (None, 0), (1, 50_000)],
    )
    exploded_df = user_functions.flat_map(
        df, lambda row: [(row["s"], i) for i in range(row["n"])], "s string, i int"
    )
    assert_rows(
        exploded_df, [("a b", 0), ("a b", 1), *(("c", i) for i in range(50_000))]
    )


def breadth_first(edges, goals):
    shortest_routes = {goal: (0, goal) for goal in goals}
    while frontier := [
        (shortest_routes[target][0] + 1, shortest_routes[target][1], node)
        for node, target in edges
        if node not in shortest_routes and target in shortest_routes
    ]:
        for hops, goal, node in sorted(frontier):
            shortest_routes.setdefault(node, (hops, goal))
    return [(node, *route) for node, route in shortest_routes.items()]


@pytest.mark.parametrize("edges_per_node", [1.1, 2.5])
def test_nearest_goal_matches_bfs_on_random_graphs(spark, edges_per_node):
    rng = random.Random(7)
    edges = [
        (rng.randrange(400), rng.choice([None, *range(420)]))
        for _ in range(int(400 * edges_per_node))
    ]
    edges += [(500, 501), (501, 502), (502, 500), (5, 5), *edges[:20]]
    goals = rng.sample(range(400), 12)
    result_df = find_nearest_goal(
        table(spark, edges, "node int, target int"),
        table(spark, [(g,) for g in goals], "node int"),
    )
    assert_rows(result_df, breadth_first(edges, goals))


def test_nearest_goal_handles_long_chain(spark):
    chain_df = spark.range(1, 3001).select(
        col("id").alias("node"), (col("id") - 1).alias("target")
    )
    assert_rows(
        find_nearest_goal(chain_df, spark.range(1).toDF("node")),
        [(node, node, 0) for node in range(3001)],
    )
    assert_rows(find_nearest_goal(chain_df, spark.range(0).toDF("node")), [])


def test_kmeans_finds_near_optimal_clustering(spark):
    points = np.random.default_rng(3).integers(0, 100, (9, 2))
    points = np.vstack([points, points[:1]])

    def compute_inertia(labels):
        clusters = [points[np.array(labels) == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    df = table(
        spark,
        [(n, *point) for n, point in enumerate(points.tolist())],
        "n int, x int, y int",
    )
    labels = [
        label
        for _, _, _, label, _ in sorted(
            collect_tuples(grid_kmeans(df, ["x", "y"], 3, range(100)))
        )
    ]
    assert compute_inertia(labels) == pytest.approx(
        min(
            compute_inertia((0, *rest, 0))
            for rest in itertools.product(range(3), repeat=8)
        )
    )


def test_kmeans_with_fewer_points_than_clusters(spark):
    df = table(spark, [(1, 1), (1, 1), (5, 0)], "x int, y int")
    expected = [(1, 1, 1, [1.0, 1.0])] * 2 + [(5, 0, 2, [5.0, 0.0])]
    assert_rows(grid_kmeans(df, ["x", "y"], 5, range(10)), expected)
    assert_rows(grid_kmeans(df.limit(0), ["x", "y"], 5, range(10)), [])
    with pytest.raises(Exception, match="outside"):
        grid_kmeans(df, ["x", "y"], 5, range(5))
    with pytest.raises(ValueError, match="too large"):
        grid_kmeans(df, ["x", "y"], 5, range(10_000))
