import random
from itertools import combinations, pairwise

import pytest

from quayside.llm import queries
from quayside.llm.components import connected_components
from quayside.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    load_documents,
    empty_table,
    edge_case_table,
)
from tests.support import assert_rows, table, collect_tuples


def signed(value):
    return value - (value >> 63 << 64)


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    expected = plain.simhash_groups(load_documents(corpus_dir))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, corpus_dir), expected_hex)


@pytest.mark.parametrize(
    "radius, tile_size", [(2, 1), (2, 512), (3, 8), (9, 4), (0, 4)]
)
def test_tiling_finds_each_similar_pair_exactly_once(spark, radius, tile_size):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for center in centers * 40
    }
    fingerprints_df = table(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]
    actual = collect_tuples(find_similar_pairs(fingerprints_df, radius, tile_size))
    assert_rows(
        list(map(sorted, actual)), [sorted(map(signed, pair)) for pair in expected]
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(999, leaf) for leaf in range(300, 600)] * 2
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    root_by_node = plain.least_reachable(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        table(spark, [*edges, (None, 1), (2000, 2000)], "a long, b long")
    )
    assert_rows(
        result, [(node, root) for node, root in root_by_node.items() if node != root]
    )


def test_handles_edge_cases_and_empty_input(spark):
    groups = {
        i: (signed(value), group_id)
        for i, value, group_id in plain.simhash_groups(EDGE_CASE_ROWS)
    }
    assert_rows(
        near_duplicates(edge_case_table(spark)),
        [(i, *groups[i]) for i, _ in EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(edge_case_table(spark))
    assert_rows(
        deduplicated_df.select("doc_id"),
        {(group_id,) for _, group_id in groups.values()},
    )
    assert near_duplicates(empty_table(spark)).isEmpty()
