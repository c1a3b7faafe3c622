import numpy as np
import pytest

from quayside.llm import queries, queries_sql
from quayside.llm.cuckoo import CuckooFilter, FilterFullError
from quayside.llm.line_dedup import LineIndex, LineRule, dedup_lines
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, docs_table, empty_table, edge_case_table
from tests.support import assert_matches_sql, assert_rows

FOOTER = "All prices include the usual taxes."


def cleaned(result_df):
    return result_df.select("document.doc_id", "document.text", "n_lines", "n_dropped")


def random_hashes(seed, size):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, size)


def test_filter_membership_after_delete_and_serialization():
    retained_hashes, deleted_hashes, absent_hashes = (
        random_hashes(seed, 20_000) for seed in range(3)
    )
    cuckoo_filter = CuckooFilter.holding(
        np.concatenate([retained_hashes, deleted_hashes])
    )
    assert (
        cuckoo_filter.contains(deleted_hashes).all()
        and cuckoo_filter.contains(absent_hashes).mean() < 0.001
    )
    cuckoo_filter.delete(deleted_hashes)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.contains(retained_hashes).all()
        and cuckoo_filter.contains(deleted_hashes).mean() < 0.001
    )


def test_colliding_hashes_are_deleted_individually():
    colliding_hashes = (7 << 48) + (np.arange(6) << 30)
    cuckoo_filter = CuckooFilter.holding(colliding_hashes)
    cuckoo_filter.delete(colliding_hashes[:5])
    assert cuckoo_filter.contains(colliding_hashes[5:]).all()
    cuckoo_filter.delete(colliding_hashes[5:])
    assert not cuckoo_filter.contains(colliding_hashes).any()


def test_failed_insert_or_delete_leaves_filter_unchanged():
    cuckoo_filter = CuckooFilter.holding(random_hashes(1, 10))
    original_bytes = cuckoo_filter.to_bytes()
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(random_hashes(2, 100))
    with pytest.raises(KeyError):
        cuckoo_filter.delete(random_hashes(3, 5))
    assert cuckoo_filter.to_bytes() == original_bytes


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.line_dedup(spark, corpus_dir), queries_sql.LINE_DEDUP, corpus_dir
    )


def test_deduplicates_on_normalized_lines(spark):
    rows = [
        (1, f"{FOOTER}\nfirst\n{FOOTER}\n{'é' * 19}\n{'É' * 20}\n"),
        (2, f" \t{FOOTER.upper()}\r\n{'é' * 19}\n{'é' * 20}"),
        (3, f"{FOOTER}\n{FOOTER}\n{'é' * 19}\n{'é' * 20}"),
        (0, FOOTER),
    ]
    expected = list(plain.dedup_lines(rows, rows))
    assert [row[3] for row in expected] == [2, 1, 0, 1]
    assert_rows(cleaned(dedup_lines(docs_table(spark, rows))), expected)


def test_incremental_updates_match_full_index_rebuild(spark, tmp_path):
    def make_doc(doc_id, *topics):
        return doc_id, "\n".join(
            f"A line that is about topic {topic}" for topic in topics
        )

    first_batch = [
        make_doc(1, 1, 2),
        make_doc(2, 1, 2),
        make_doc(3, 1),
        make_doc(4, 1, 3),
    ]
    # Add enough new duplicate lines to overflow the filters sized for the first batch.
    second_batch = [make_doc(doc_id, 2, *range(10, 300)) for doc_id in (5, 6, 7)]
    all_docs_df = docs_table(spark, first_batch + second_batch)
    LineIndex(spark, str(tmp_path), shards=2).insert(docs_table(spark, first_batch))
    index = LineIndex(spark, str(tmp_path))

    def assert_matches_reference(indexed_docs, **options):
        expected = plain.dedup_lines(first_batch + second_batch, indexed_docs)
        assert_rows(cleaned(index.dedup(all_docs_df, **options)), expected)

    index.insert(docs_table(spark, second_batch + first_batch[:1]))
    assert_matches_reference(first_batch + second_batch)
    assert_matches_reference(first_batch + second_batch, max_broadcast_bytes=0)
    index.delete(docs_table(spark, [*second_batch, make_doc(99)]))
    assert_matches_reference(first_batch)
    index.compact()
    index.insert(docs_table(spark, [make_doc(4, 2)]))
    assert_matches_reference([*first_batch[:3], make_doc(4, 2)])
    with pytest.raises(ValueError):
        LineIndex(spark, str(tmp_path), LineRule(min_docs=2))


def test_handles_edge_cases_and_empty_input(spark):
    result_df = dedup_lines(edge_case_table(spark))
    assert_rows(cleaned(result_df), plain.dedup_lines(EDGE_CASE_ROWS, EDGE_CASE_ROWS))
    assert result_df.select("document.*").columns == edge_case_table(spark).columns
    assert dedup_lines(empty_table(spark)).isEmpty()
