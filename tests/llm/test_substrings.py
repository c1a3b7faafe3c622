import random

import pytest

from quayside.llm import queries, queries_sql
from quayside.llm.substrings import remove_repeats
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    docs_table,
    empty_table,
    edge_case_table,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows, physical_plan, collect_tuples


def assert_matches_brute_force(result, rows, window):
    actual = [
        (doc_id, plain.split_words(text), *counts)
        for doc_id, text, *counts, _ in collect_tuples(result)
    ]
    assert_rows(actual, plain.remove_repeated_spans(rows, window))


def test_substring_dedup_matches_sql(spark, corpus_dir):
    result = queries.substring_dedup(spark, corpus_dir)
    assert_matches_sql(result, queries_sql.SUBSTRING_DEDUP, corpus_dir)
    assert physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("window", [1, 4, 13])
def test_deduplicates_spans_of_varying_length_and_offset(spark, window):
    rng = random.Random(window)
    source_words = generate_text(0, 120).split()
    rows = []
    for doc_id in rng.sample(range(-100, 100), 150):
        start = rng.randrange(len(source_words))
        span = " ".join(
            source_words[start : start + rng.randint(window - 1, window + 3)]
        )
        padding = [generate_text(rng.random(), rng.randrange(9)) for _ in range(2)]
        rows.append((doc_id, f" {span} ".join(padding)))
    assert_matches_brute_force(
        remove_repeats(docs_table(spark, rows), window, 2000), rows, window
    )


def test_removes_maximal_spans_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d e"),
        (2, "d e f g"),
        (3, " x\ta  b\nc d e f g\n\ny \n z a b c "),
    ]
    result = remove_repeats(docs_table(spark, rows), window=3).filter("doc_id = 3")
    assert_rows(
        result, [(3, " x\ty \n z ", 13, 10, [(1, 5, 1), (4, 4, 2), (10, 3, 1)])]
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(
        remove_repeats(edge_case_table(spark)), EDGE_CASE_ROWS, 13
    )
    assert_matches_brute_force(
        remove_repeats(docs_table(spark, EDGE_CASE_ROWS[:3])), EDGE_CASE_ROWS[:3], 13
    )
    assert remove_repeats(empty_table(spark)).isEmpty()
