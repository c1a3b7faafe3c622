"""Test that task retries and partitioning don't affect results and duplicates don't cause skew."""

from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from quayside.llm import recipe
from quayside.llm.backoff import score_corpus
from quayside.llm.blocks import SHUFFLE_BATCH_SCHEMA, TextBlocks
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.packing import pack
from quayside.llm.simhash import near_duplicates
from quayside.llm.substrings import remove_repeats
from quayside.llm.words import Words
from tests.llm.samples import DOCS_SCHEMA, docs_table, generate_text
from tests.support import assert_rows, collect_tuples

# A third of the documents have identical text.
DOCS_WITH_DUPLICATES = [
    (doc_id, generate_text(doc_id if doc_id % 3 else 0, 100)) for doc_id in range(600)
]


def packed(docs):
    return pack(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS, lot_size=200)


@pytest.mark.parametrize(
    "operator",
    [
        dedup_lines,
        near_duplicates,
        packed,
        score_corpus,
        partial(remove_repeats, block_bytes=9999),
    ],
)
def test_results_are_independent_of_task_retries_and_partitioning(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    flaky_df = (
        docs_table(spark, DOCS_WITH_DUPLICATES[::-1])
        .repartition(3)
        .mapInArrow(fail_first_attempt, DOCS_SCHEMA)
    )
    assert_rows(
        operator(flaky_df),
        collect_tuples(operator(docs_table(spark, DOCS_WITH_DUPLICATES))),
    )


def test_duplicates_and_frequent_words_do_not_skew_blocks_or_partitions(spark):
    blocks = TextBlocks(docs_table(spark, DOCS_WITH_DUPLICATES), block_bytes=30_000)
    key_space = blocks.key_space()

    def count_words(block):
        keys = key_space.keys(Words(block.texts).hashes())
        return key_space.parcels(block, *np.unique(keys, return_counts=True))

    shuffle_batches_df = blocks.map(count_words, SHUFFLE_BATCH_SCHEMA)
    for group_key in ("block", "partition"):
        sizes = [
            size
            for _, size in collect_tuples(
                shuffle_batches_df.groupBy(group_key).agg(F.sum(length("keys")))
            )
        ]
        assert len(sizes) == key_space.partitions > 5 and max(sizes) < 1.5 * np.mean(
            sizes
        )
