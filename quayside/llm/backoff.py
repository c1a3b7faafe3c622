"""Stupid Backoff scoring (Brants et al., 2007), implemented as a count, a join and a sum.

Corpus n-gram counts are aggregated into a hash-partitioned table. The n-grams of the documents to
score are joined to it, and word log scores are summed per document. The model is never broadcast
or collected, so it can grow with the corpus.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.blocks import (
    BLOCK_BYTES,
    SHUFFLE_BATCH_SCHEMA,
    Block,
    KeySpace,
    TextBlocks,
    look_up,
    reduce_by_key,
)
from quayside.llm.corpus import Columns
from quayside.llm.words import Words, extend_hashes
from quayside.storage.location import Location

SCORES_SCHEMA = "doc_id long, n_words long, n_backoffs long, log10_score double, mean_log10_score double"

# Keeps key collisions, which merge counts, below one in a million n-grams.
_EXTRA_KEY_BITS = 20


@dataclass(frozen=True)
class NgramCounts:
    """Corpus counts for all n-grams of up to ``order`` words.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased.
    """

    table: DataFrame
    order: int
    space: KeySpace

    @classmethod
    def of(
        cls, docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
    ) -> NgramCounts:
        blocks = TextBlocks(docs, block_bytes)
        key_space = blocks.key_space()
        return cls(
            reduce_by_key(
                key_space, _count_block_ngrams(blocks, order, key_space), np.add
            ),
            order,
            key_space,
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)
        metadata = json.dumps({"order": self.order, **asdict(self.space)})
        Location(self.table.sparkSession, f"{path}/_model.json").create(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramCounts:
        metadata = json.loads(Location(spark, f"{path}/_model.json").read_text())
        order = metadata.pop("order")
        return cls(spark.read.parquet(path), order, KeySpace(**metadata))

    def score(
        self, docs: DataFrame, penalty: float = 0.4, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Score held-out documents, returning ``SCORES_SCHEMA`` rows; see ``score_corpus``."""
        blocks = TextBlocks(docs, block_bytes)
        lookup_df = look_up(
            self.space, _count_block_ngrams(blocks, self.order, self.space), self.table
        )
        return blocks.map(
            partial(_score_block, self.order, self.space, penalty, 0),
            SCORES_SCHEMA,
            lookup_df,
        )


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents against corpus-wide n-gram counts, returning one ``SCORES_SCHEMA`` row each.

    A word's score is ``count(context, word) / count(context)`` for its longest observed context,
    multiplied by ``penalty`` for each context word dropped; ``n_backoffs`` counts these steps.
    Unseen words get a count of 1. Counts exclude the occurrence being scored (leave-one-out);
    otherwise every n-gram would match itself. Lower mean scores indicate less typical text.

    A document with no words has a score of 0 and a null mean. Duplicate rows are all counted and
    scored.
    """
    blocks = TextBlocks(docs, block_bytes)
    key_space = blocks.key_space(_EXTRA_KEY_BITS)
    ngrams_df = _count_block_ngrams(blocks, order, key_space)
    # Drop n-grams that occur only once, since their leave-one-out count is zero.
    counts_df = reduce_by_key(
        key_space, ngrams_df, np.add, keep=lambda count: count > 1
    )
    lookup_df = look_up(key_space, ngrams_df, counts_df)
    return blocks.map(
        partial(_score_block, order, key_space, penalty, 1), SCORES_SCHEMA, lookup_df
    )


def _count_block_ngrams(
    blocks: TextBlocks, order: int, key_space: KeySpace
) -> DataFrame:
    """Return each block's distinct n-grams and their counts as shuffle batches."""
    if order < 1:
        raise ValueError("the order must be at least 1")

    def count_ngrams(block: Block) -> Columns:
        words = Words([text.lower() for text in block.texts])
        keys, counts = np.unique(
            _ngram_keys(words, order, key_space), return_counts=True
        )
        counts[0] = len(words)
        return key_space.parcels(block, keys, counts)

    return blocks.map(count_ngrams, SHUFFLE_BATCH_SCHEMA)


def _ngram_keys(words: Words, order: int, key_space: KeySpace) -> np.ndarray:
    """Return key 0 (the empty n-gram, for the total word count), then 1-gram, 2-gram, ... keys."""
    word_hashes = words.hashes()
    ngram_hashes = np.zeros(len(words), np.uint64)
    keys = [np.zeros(1, np.uint64)]
    for context_len in range(order):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
        keys.append(key_space.keys(ngram_hashes[words.position >= context_len]))
    return np.concatenate(keys)


def _score_block(
    order: int, key_space: KeySpace, penalty: float, own: int, block: Block
) -> Columns:
    words = Words([text.lower() for text in block.texts])
    _, inverse = np.unique(_ngram_keys(words, order, key_space), return_inverse=True)
    counts = (block.replies[0] - own)[inverse]

    total_words, lower_order_counts, remaining_counts = max(counts[0], 1), *np.split(
        counts[1:], [len(words)]
    )
    ratio = np.maximum(lower_order_counts, 1) / total_words
    matched_context_len = np.zeros(len(words), np.int64)
    for context_len in range(1, order):
        positions = np.flatnonzero(words.position >= context_len)
        ngram_counts = np.zeros(len(words), np.int64)
        ngram_counts[positions], remaining_counts = np.split(
            remaining_counts, [len(positions)]
        )
        seen = np.flatnonzero(ngram_counts > 0)
        ratio[seen] = ngram_counts[seen] / np.maximum(
            lower_order_counts[seen - 1], ngram_counts[seen]
        )
        matched_context_len[seen], lower_order_counts = context_len, ngram_counts

    backoffs = words.count_by_text(
        np.minimum(words.position, order - 1) - matched_context_len
    )
    scores = words.sum_by_text(np.log10(ratio)) + backoffs * np.log10(penalty)
    return {
        "doc_id": block.doc_ids,
        "n_words": words.counts,
        "n_backoffs": backoffs,
        "log10_score": scores,
        "mean_log10_score": pa.array(
            scores / np.maximum(words.counts, 1), mask=words.counts == 0
        ),
    }
