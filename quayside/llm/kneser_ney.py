"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) for each language.

The model is a hash-partitioned table, and texts are scored by joining their n-grams to it. It is
never broadcast or collected, so it can scale with the training corpus. Each key is the 64-bit hash
of a language and a word sequence, so all languages share one table.

Training runs one pass per n-gram length, from the highest order down to the empty sequence. Each
pass sums the partial counts from all blocks and sends each n-gram's total to exactly one block that
contains it. In the next pass, that block adds the total to the n-gram's context and increments the
continuation count of its suffix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from quayside.llm.arrays import distinct_keys, run_bounds
from quayside.llm.blocks import (
    BLOCK_BYTES,
    LOW_DISK_USAGE_CONF,
    SHUFFLE_BATCH_SCHEMA,
    Block,
    KeySpace,
    TextBlocks,
    look_up,
    map_partitions,
    reduce_by_key,
    repartition_table,
)
from quayside.llm.corpus import Columns
from quayside.llm.int_lists import pack, pack_sorted, records, unpack_sorted
from quayside.llm.words import Words, extend_hashes, hash_strings
from quayside.operators.joins import union_by_name
from quayside.session import IterationMaterializer, scoped_settings

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Beginning-of-sequence marker that pads the context before the first word of a text.
_BOS_HASH = np.uint64(1)

# Each record holds a sequence's count, plus the total count and total mass of its continuations.
_COUNTS_CODEC = records(np.float64, 3)
_ENTRY_CODEC = records(np.float32, 3)
# A pass outputs replies for the blocks, plus each partition's model entries under ``_NO_BLOCK``.
_AGGREGATED_COUNTS_SCHEMA = f"{SHUFFLE_BATCH_SCHEMA}, counts_of_counts array<long>"
_NO_BLOCK = -1


@dataclass(frozen=True)
class Discounts:
    """One order's discounts for counts of 1, 2 and 3+. Counts below ``min_count`` get no mass."""

    amounts: tuple[float, ...]
    min_count: int

    @classmethod
    def estimate(cls, counts_of_counts: list[int], min_count: int) -> Discounts:
        """Estimate discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
        if all(counts_of_counts):
            scale = counts_of_counts[0] / (
                counts_of_counts[0] + 2 * counts_of_counts[1]
            )
            amounts = tuple(
                k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
                for k in (1, 2, 3)
            )
            if min(amounts) > 0:
                return cls(amounts, min_count)
        return cls(_FALLBACK_DISCOUNTS, min_count)

    def mass(self, counts: np.ndarray) -> np.ndarray:
        discounts = np.array([0, *self.amounts])[np.minimum(counts, 3).astype(np.int64)]
        return (counts - discounts) * (counts >= self.min_count)


@dataclass(frozen=True)
class ScoredWords:
    """Words with their hashes and probabilities, plus each text's out-of-vocabulary probability."""

    words: Words
    hashes: np.ndarray
    chances: np.ndarray
    unknown_chances: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """An n-gram ``table`` and the ``discounts`` for each order, starting with unigrams.

    Each entry holds a sequence's n-gram count, its total count as a context and its backoff weight.
    The count of the empty sequence is the vocabulary size of its language.
    """

    table: DataFrame
    space: KeySpace
    discounts: list[Discounts]

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        order: int = 3,
        min_count: int = 2,
        block_bytes: int = BLOCK_BYTES,
    ) -> KneserNey:
        """Train on the non-null ``lang`` and ``text`` of all rows, tokenized on ASCII whitespace.

        The input is read once per pass, so materialize it first if it is expensive to compute.
        Multi-word n-grams with a count below ``min_count`` are pruned and their mass goes to the
        backoff, which also keeps the model from memorizing its training data.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        if "doc_id" not in texts.columns:
            texts = texts.withColumn("doc_id", lit(0))
        blocks = TextBlocks(texts, block_bytes, carried=["lang"])
        key_space = blocks.key_space()
        materializer = IterationMaterializer("ngrams")
        is_entry = col("block") == _NO_BLOCK
        discounts, entries = [], []
        with scoped_settings(texts.sparkSession, LOW_DISK_USAGE_CONF):
            partial_counts = blocks.map(
                partial(_count_highest_order, key_space, order), SHUFFLE_BATCH_SCHEMA
            )
            for length in range(order, -1, -1):
                count_threshold = min_count if length > 1 else 1
                aggregated_counts = map_partitions(
                    key_space,
                    partial_counts,
                    partial(_aggregate_counts, count_threshold),
                    _AGGREGATED_COUNTS_SCHEMA,
                )
                materialized = materializer.store(
                    union_by_name([aggregated_counts, *entries])
                )
                entries = [materialized.filter(is_entry).drop("counts_of_counts")]
                if length:
                    counts_of_counts = materialized.agg(
                        *(F.sum(get("counts_of_counts", k)) for k in range(4))
                    )
                    discounts.insert(
                        0,
                        Discounts.estimate(
                            list(counts_of_counts.first()), count_threshold
                        ),
                    )
                    count_ngrams = partial(
                        _count_lower_order, key_space, length, discounts[0]
                    )
                    partial_counts = blocks.map(
                        count_ngrams,
                        SHUFFLE_BATCH_SCHEMA,
                        materialized.filter(~is_entry),
                    )
            table = reduce_by_key(key_space, entries[0], np.add, packing=_ENTRY_CODEC)
            return cls(materializer.store(table), key_space, discounts)

    def score(
        self,
        blocks: TextBlocks,
        build_output: Callable[[Block, ScoredWords], Columns],
        schema: str,
    ) -> DataFrame:
        """Score each block and convert it to rows with ``build_output``. Blocks need ``lang``."""
        # Repartition a small model, or a large corpus would send all its keys to a few groups.
        key_space = max(
            self.space, blocks.key_space(), key=lambda space: space.partitions
        )
        table, discounts = self.table, self.discounts
        if key_space != self.space:
            table = repartition_table(key_space, table, _ENTRY_CODEC)

        def build_requests(block: Block) -> Columns:
            return _NgramKeys.of(block, len(discounts)).parcels(key_space, block.number)

        def score_block(block: Block) -> Columns:
            ngrams = _NgramKeys.of(block, len(discounts))
            return build_output(block, ngrams.scored(block.replies[0], discounts))

        lookup_results = look_up(
            key_space,
            blocks.map(build_requests, SHUFFLE_BATCH_SCHEMA),
            table,
            _ENTRY_CODEC,
        )
        return blocks.map(score_block, schema, lookup_results, packing=_ENTRY_CODEC)

    def probabilities(
        self, words: Words, hashes: np.ndarray, languages: pa.Array
    ) -> np.ndarray:
        """Return each word's probability given its context, or NaN if its language is unknown.

        Intended for scoring a few texts on the driver. Only the entries they need are fetched.
        """
        if not len(words):
            return np.empty(0)
        ngrams = _NgramKeys(words, hashes, languages, len(self.discounts))
        requests = pa.table(ngrams.parcels(self.space, 0))
        requests_df = self.table.sparkSession.createDataFrame(requests)
        lookup_results = (
            look_up(self.space, requests_df, self.table, _ENTRY_CODEC)
            .toArrow()
            .sort_by("partition")
        )
        return ngrams.scored(
            _ENTRY_CODEC.unpack(lookup_results["values"])[0], self.discounts
        ).chances


class _NgramKeys:
    """N-gram hashes up to ``order``: ``keys[n][i]`` is the n-gram that ends at position ``i``.

    Each text has a beginning-of-sequence position (in ``starts``) followed by its word positions
    (in ``places``). An n-gram's context is therefore the (n-1)-gram that ends one position earlier.
    """

    def __init__(
        self, words: Words, hashes: np.ndarray, languages: pa.Array, order: int
    ):
        self._words, self._hashes = words, hashes
        self.starts = words.bounds[:-1] + np.arange(len(words.counts))
        self.places = np.arange(len(words)) + words.text_index + 1
        self.keys = [
            np.repeat(
                extend_hashes(np.uint64(0), hash_strings(languages)), words.counts + 1
            )
        ]
        padded_hashes = np.insert(hashes, words.bounds[:-1], _BOS_HASH)
        for _ in range(order):
            contexts = np.roll(self.keys[-1], 1)
            contexts[self.starts] = self.keys[-1][self.starts]
            self.keys.append(extend_hashes(contexts, padded_hashes))

    @classmethod
    def of(cls, block: Block, order: int) -> _NgramKeys:
        words = Words(block.texts)
        return cls(words, words.hashes(), block.carried["lang"], order)

    def parcels(self, key_space: KeySpace, block_id: int) -> Columns:
        """Build lookup requests for all distinct keys. Pass the lookup results to ``scored``."""
        keys = np.sort(self._wanted())
        return key_space.parcels_from(block_id, keys[run_bounds(keys)[:-1]])

    def scored(self, entries: np.ndarray, discounts: list[Discounts]) -> ScoredWords:
        root_indices, ngram_indices = np.split(
            distinct_keys(self._wanted())[2], [len(self.starts)]
        )
        count, total, backoff = entries[root_indices].T
        # The base distribution is uniform over the language's vocabulary plus one unknown token.
        vocab_sizes = np.where(total > 0, count + 1, np.nan)
        unknown_probs = (backoff / vocab_sizes).astype(np.float64)
        probs = np.repeat((1 / vocab_sizes).astype(np.float64), self._words.counts + 1)
        total, backoff = np.repeat([total, backoff], self._words.counts + 1, axis=1)

        for entry_indices, discount in zip(
            np.split(ngram_indices, len(discounts)), discounts
        ):
            count, *context_stats = entries.take(entry_indices, axis=0).T
            # Back off completely when the context is missing from the model.
            probs[1:] *= backoff[:-1] + (total[:-1] == 0)
            probs[1:] += discount.mass(count[1:]).astype(np.float32) / np.maximum(
                total[:-1], 1
            )
            total, backoff = context_stats
        return ScoredWords(self._words, self._hashes, probs[self.places], unknown_probs)

    def _wanted(self) -> np.ndarray:
        return np.concatenate([self.keys[0][self.starts], *self.keys[1:]])


def _count_highest_order(key_space: KeySpace, order: int, block: Block) -> Columns:
    ngrams = _NgramKeys.of(block, order)
    keys, counts = np.unique(ngrams.keys[order], return_counts=True)
    partial_counts = np.zeros((len(keys), 3))
    partial_counts[:, 0] = counts
    partial_counts[np.searchsorted(keys, ngrams.keys[order][ngrams.starts])] = 0
    return key_space.parcels_from(block.number, keys, partial_counts, _COUNTS_CODEC)


def _count_lower_order(
    key_space: KeySpace, length: int, discounts: Discounts, block: Block
) -> Columns:
    """Derive lower-order counts from the ``length``-word n-gram totals sent to this block."""
    *_, lower_order_keys, ngram_keys = _NgramKeys.of(block, length).keys
    assigned_indices = np.flatnonzero(block.replies[0])
    positions = distinct_keys(ngram_keys)[1][assigned_indices]
    counts = block.replies[0][assigned_indices]
    keys, _, inverse_indices = distinct_keys(lower_order_keys)
    suffixes = inverse_indices[positions]
    contexts = inverse_indices[positions - 1]
    partial_counts = [
        np.bincount(suffixes, minlength=len(keys)),
        np.bincount(contexts, counts, len(keys)),
        np.bincount(contexts, discounts.mass(counts), len(keys)),
    ]
    return key_space.parcels_from(
        block.number, keys, np.column_stack(partial_counts), _COUNTS_CODEC
    )


def _aggregate_counts(min_count: int, batches: pa.Table) -> Columns:
    """Aggregate one partition's partial counts into ``_AGGREGATED_COUNTS_SCHEMA`` rows."""
    batches = batches.sort_by("block")
    keys, bounds = unpack_sorted(batches["keys"])
    partial_counts, _ = _COUNTS_CODEC.unpack(batches["values"])
    unique_keys, first_indices, inverse_indices = distinct_keys(keys)
    count, total, mass = (
        np.bincount(inverse_indices, column) for column in partial_counts.T
    )
    reply_counts = np.zeros(len(keys), np.int64)
    reply_counts[first_indices] = count

    is_ngram = count >= min_count
    is_context = mass > 0
    backoff = 1 - mass / np.maximum(total, 1)
    entries = np.column_stack(
        [count * is_ngram, total * is_context, backoff * is_context]
    )
    entry_indices = np.flatnonzero(is_ngram | is_context)
    entry_bounds = np.array([0, len(entry_indices)])
    nulls = [None] * len(batches)
    return {
        "partition": np.full(len(batches) + 1, batches["partition"][0].as_py()),
        "block": np.append(batches["block"].to_numpy(), _NO_BLOCK),
        "keys": nulls + pack_sorted(unique_keys[entry_indices], entry_bounds),
        "values": pack(reply_counts, bounds)
        + _ENTRY_CODEC.pack(entries[entry_indices], entry_bounds),
        "counts_of_counts": [
            *nulls,
            [np.count_nonzero(count == k) for k in range(1, 5)],
        ],
    }
