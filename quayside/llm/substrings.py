"""Cross-document substring deduplication using fixed-block anchors.

Each document is split into *anchors*: non-overlapping word n-grams half a window long. Every window
contains a complete anchor, so three steps find all duplicate spans:

1. Index the anchors and probe the index with the n-gram at every position of every document.
2. Extend each hit left and right to every window that contains it.
3. Merge the windows that also occur in an earlier document into maximal spans.

Hits are never joined pairwise. Identical windows are grouped by their 64-bit hash and reduced to
the minimum document id, so the cost is linear, not quadratic, in the number of copies of a passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import (
    window_coverage_mask,
    distinct_keys,
    reduce_values_by_key,
)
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
from quayside.llm.words import Words, window_hashes

DEDUPLICATED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<first_word: long, n_words: long, source_id: long>>"
)

# Short keys are sufficient: an anchor hash collision only costs an extension that finds no match.
_EXTRA_ANCHOR_BITS = 8
# Each key's counts are packed into one integer: probes in the low 32 bits, anchors in the high 32.
_ANCHOR_INCREMENT = 1 << 32


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Returns one ``DEDUPLICATED_SCHEMA`` row per input row. ``text``
    keeps its formatting: each word is removed along with its trailing whitespace. ``repeats`` lists
    the maximal spans of windows that first occur in the same document, ``source_id``; adjacent
    spans may overlap. The ``carried`` columns are passed through unchanged.

    Texts shorter than a window are unchanged, and null texts become empty. Duplicates within a
    document, or among rows that share an id, are not removed.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    blocks = TextBlocks(docs, block_bytes, carried)
    anchor_space = blocks.key_space(_EXTRA_ANCHOR_BITS)
    window_space = blocks.key_space()
    finder = _DuplicateSpanFinder(window, anchor_space, window_space)

    probes = blocks.map(finder.probe, SHUFFLE_BATCH_SCHEMA)
    hits = look_up(
        anchor_space, probes, reduce_by_key(anchor_space, probes, np.add, _is_hit)
    )
    windows = blocks.map(finder.extend, SHUFFLE_BATCH_SCHEMA, hits)
    source_ids = look_up(
        window_space, windows, reduce_by_key(window_space, windows, np.minimum)
    )
    return blocks.map(
        finder.cut, blocks.with_carried(DEDUPLICATED_SCHEMA), hits, source_ids
    )


def _is_hit(packed_counts: np.ndarray) -> np.ndarray:
    """Flag keys with an anchor and at least two probes, as an anchor always matches itself."""
    n_anchors, n_probes = np.divmod(packed_counts, _ANCHOR_INCREMENT)
    return (n_anchors > 0) & (n_probes > 1)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    window: int
    anchor_space: KeySpace
    window_space: KeySpace

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    def probe(self, block: Block) -> Columns:
        words = Words(block.texts)
        positions, keys = self._probes(words, words.hashes())
        unique_keys, counts = np.unique(keys, return_counts=True)
        counts = np.minimum(counts, 2)
        anchor_keys = np.sort(keys[words.position[positions] % self.anchor == 0])
        counts[np.searchsorted(unique_keys, anchor_keys)] |= _ANCHOR_INCREMENT
        return self.anchor_space.parcels(block, unique_keys, counts)

    def extend(self, block: Block) -> Columns:
        words = Words(block.texts)
        starts, keys = self._windows_around_hits(words, block.replies[0])
        doc_ids = block.doc_ids[words.text_index[starts]]
        return self.window_space.parcels(
            block, *reduce_values_by_key(keys, doc_ids, np.minimum)
        )

    def cut(self, block: Block) -> Columns:
        words = Words(block.texts)
        starts, keys = self._windows_around_hits(words, block.replies[0])
        source_ids = block.replies[1][distinct_keys(keys)[2]]
        is_duplicate = source_ids < block.doc_ids[words.text_index[starts]]
        starts = starts[is_duplicate]
        source_ids = source_ids[is_duplicate]
        remove_mask = window_coverage_mask(
            np.bincount(starts, minlength=len(words)), self.window
        )
        return {
            "doc_id": block.doc_ids,
            "text": _remove_words(words, remove_mask),
            "n_words": words.counts,
            "n_removed": words.count_by_text(remove_mask),
            "repeats": self._chained(words, starts, source_ids),
            **block.carried,
        }

    def _probes(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(words.starts_window(self.anchor))
        return positions, self.anchor_space.keys(
            window_hashes(hashes, self.anchor)[positions]
        )

    def _windows_around_hits(
        self, words: Words, hit_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and keys of all windows that contain a hit."""
        hashes = words.hashes()
        positions, keys = self._probes(words, hashes)
        is_hit = np.zeros(len(words), bool)
        is_hit[positions] = (hit_counts > 0)[distinct_keys(keys)[2]]
        contains_hit = window_coverage_mask(
            is_hit[::-1], self.window - self.anchor + 1
        )[::-1]
        starts = np.flatnonzero(contains_hit & words.starts_window(self.window))
        return starts, self.window_space.keys(
            window_hashes(hashes, self.window)[starts]
        )

    def _chained(
        self, words: Words, starts: np.ndarray, source_ids: np.ndarray
    ) -> pa.Array:
        """Merge each text's consecutive duplicate windows with the same source into spans."""
        text_indices = words.text_index[starts]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (
            (np.diff(starts) != 1)
            | (np.diff(source_ids) != 0)
            | (np.diff(text_indices) != 0)
        )
        span_offsets = np.flatnonzero(is_span_start)
        lengths = np.diff(span_offsets, append=len(starts)) + self.window - 1
        spans = pa.StructArray.from_arrays(
            [words.position[starts[span_offsets]], lengths, source_ids[span_offsets]],
            ["first_word", "n_words", "source_id"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[span_offsets], words.bounds), spans
        )


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts with the masked words and their trailing whitespace removed."""
    remove_indices = np.flatnonzero(remove_mask)
    text_ends = words.text_starts[1:] - 1
    next_starts = np.append(words.starts[1:], len(words.data))
    remove_starts = words.starts[remove_indices]
    remove_ends = np.minimum(
        next_starts[remove_indices], text_ends[words.text_index[remove_indices]]
    )

    keep_starts = np.sort(np.concatenate([words.text_starts[:-1], remove_ends]))
    keep_ends = np.sort(np.concatenate([remove_starts, text_ends]))
    keep_starts, keep_ends = (
        keep_starts[keep_starts < keep_ends],
        keep_ends[keep_starts < keep_ends],
    )
    fragments = [[] for _ in text_ends]
    for text_idx, start, stop in zip(
        np.searchsorted(text_ends, keep_ends), keep_starts, keep_ends
    ):
        fragments[text_idx].append(words.data[start:stop])
    return pa.array(map(b"".join, fragments), pa.binary()).view(pa.string())
