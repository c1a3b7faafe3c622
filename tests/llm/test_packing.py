import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.packing import (
    assemble_sequences,
    best_two_fit,
    assign_packing_buckets,
    pack,
)
from quayside.llm.tokenizing import tokenize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    docs_table,
    load_documents,
    empty_table,
    edge_case_table,
)
from tests.support import assert_rows, table, collect_tuples


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(0, stop - capacity)
            yield doc_id, piece_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*spans)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(spans[-1]) for spans in spans_by_sequence.values()]


def test_best_two_fit_replaces_smallest_piece_with_pair():
    # Greedy packing would start with 5 + 4 and need three sequences.
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]
    assert list(best_two_fit(np.array([6, 3, 2]), 10)) == [[6, 3], [2]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_packs_each_piece_once_within_capacity(lengths):
    sequences = list(best_two_fit(np.array(lengths, int), 30))
    assert sorted(chain(*sequences)) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in sequences)
    assert sum(sum(sequence) <= 15 for sequence in sequences) <= 1


def test_query_packs_all_tokens_with_high_utilization(spark, corpus_dir, tokenizer_dir):
    result_df = queries.sequence_packing(spark, corpus_dir)
    expected_pieces = reference_pieces(
        load_documents(corpus_dir), tokenizer_dir / "byte_bpe_50k.json", 1024
    )
    expected_rows = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces
    ]
    assert_rows(result_df.drop("sequence_id", "offset"), expected_rows)
    sizes = sequence_sizes(result_df)
    assert max(sizes) <= 1024 and sum(sizes) > 0.98 * 1024 * len(sizes)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, tokenizer_dir, name):
    edge_case_fragments = [
        *" \n\t\r.,!'-1é漢😀\x1f\x85\xa0 ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    fragments = [*edge_case_fragments, "it", " The", " a", "words"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(3000)
    ]
    pieces_df = tokenize(docs_table(spark, rows), str(tokenizer_dir / name), 2, 8)
    assert_rows(pieces_df, reference_pieces(rows, tokenizer_dir / name, 8))


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    packed_df = pack(
        tokenize(edge_case_table(spark), tokenizer_path, 2, 128), 128, lot_size=500
    )
    assert max(sequence_sizes(packed_df)) == 128
    actual = [
        (doc_id, np.array(token_ids[start:stop], "<u4").tobytes())
        for _, token_ids, doc_ids, offsets in collect_tuples(
            assemble_sequences(packed_df)
        )
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert_rows(
        actual,
        [
            (row[0], row[-1])
            for row in reference_pieces(EDGE_CASE_ROWS, tokenizer_path, 128)
        ],
    )
    assert assemble_sequences(
        pack(tokenize(empty_table(spark), tokenizer_path, 2, 128), 128)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError):
        pack(table(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 10)


def test_skewed_doc_id_is_distributed_across_buckets(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS n",
        "if(id % 3 = 0, 0, id) AS doc_id",
        "0 AS piece",
        "1 + id % 7 AS length",
    )
    bucket_sizes = dict(
        collect_tuples(
            assign_packing_buckets(pieces_df, 60, 100).groupBy("lot").count()
        )
    )
    assert sum(bucket_sizes.values()) == 6000 and max(bucket_sizes.values()) <= 300
    packed_df = pack(pieces_df, 10, lot_size=100)
    assert_rows(packed_df.select(pieces_df.columns), collect_tuples(pieces_df))
    assert max(sequence_sizes(packed_df)) == 10
