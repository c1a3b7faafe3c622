from collections import Counter

import pytest
import xxhash

from quayside.llm import queries, recipe
from quayside.llm.sharding import ShardTable
from tests.llm.samples import load_documents, empty_table, edge_case_table
from tests.support import assert_rows, physical_plan, collect_tuples

SHARD_NAMES = [f"shard-{number}" for number in range(20)]


def test_shard_placement_assigns_documents_without_shuffle(spark, corpus_dir):
    lookup = ShardTable(recipe.SHARDS)

    def get_shard(doc_id):
        key = int.from_bytes(xxhash.xxh64_digest(str(doc_id).encode(), 42), signed=True)
        return lookup.names[lookup.owners[key % len(lookup.owners)]]

    result = queries.shard_placement(spark, corpus_dir)
    assert_rows(
        result,
        [(doc_id, get_shard(doc_id)) for doc_id, _ in load_documents(corpus_dir)],
    )
    plan = physical_plan(result)
    assert not any(
        name in plan for name in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_slot_allocation_is_weighted_and_order_independent():
    assert set(Counter(ShardTable(SHARD_NAMES).owners).values()) == {3276, 3277}
    assert (
        ShardTable(SHARD_NAMES, 101).owners == ShardTable(SHARD_NAMES[::-1], 101).owners
    )
    assert Counter(ShardTable({"a": 1, "b": 3}, 101).owners) == {0: 25, 1: 76}


def test_adding_shard_causes_near_minimal_rebalancing(spark):
    df = spark.range(42_000).toDF("doc_id")
    moves = collect_tuples(
        ShardTable(SHARD_NAMES).moves(df, ShardTable([*SHARD_NAMES, "new"]))
    )
    assert (
        1800 < sum(new_shard == "new" for _, _, new_shard in moves) <= len(moves) < 2500
    )


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a", "a"], 7), ({"a": 0}, 7), (SHARD_NAMES, 7), (SHARD_NAMES, 91)],
)
def test_rejects_invalid_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_writes_all_edge_case_rows(spark, tmp_path):
    lookup = ShardTable(SHARD_NAMES[:3], 101)
    df = edge_case_table(spark)
    lookup.write(df.withColumn("shard", df["doc_id"]), f"{tmp_path}/out")
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows(written_df.drop("shard"), collect_tuples(df))
    assert_rows(written_df, collect_tuples(lookup.place(df)))
    assert lookup.place(empty_table(spark)).isEmpty()
