import pytest

from quayside.llm import queries, queries_sql
from quayside.llm.backoff import NgramCounts, score_corpus
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    docs_table,
    empty_table,
    edge_case_table,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows, physical_plan

CORPUS = [
    (doc_id, generate_text(doc_id, doc_id * 3, vocabulary=12)) for doc_id in range(60)
]


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.backoff_scores(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.BACKOFF_SCORES, corpus_dir)
    assert physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_across_multiple_blocks(spark, order):
    result_df = score_corpus(docs_table(spark, CORPUS), order, block_bytes=1500)
    assert_rows(result_df, plain.backoff_scores(CORPUS, CORPUS, order, own=1))


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    NgramCounts.of(docs_table(spark, CORPUS), block_bytes=5000).save(
        f"{tmp_path}/model"
    )
    unseen_docs = [
        (1, generate_text("new", 40, vocabulary=12).upper()),
        (2, "never seen before"),
        (3, None),
    ]
    result_df = NgramCounts.load(spark, f"{tmp_path}/model").score(
        docs_table(spark, unseen_docs)
    )
    assert_rows(result_df, plain.backoff_scores(unseen_docs, CORPUS, 3, own=0))


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows(
        score_corpus(edge_case_table(spark)),
        plain.backoff_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 3, own=1),
    )
    assert_rows(score_corpus(docs_table(spark, [(1, None)])), [(1, 0, 0, 0.0, None)])
    assert score_corpus(empty_table(spark)).isEmpty()
