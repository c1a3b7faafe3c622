"""Detect benchmark items in a corpus, even when their numbers, names and units have changed.

Items and documents are converted to *templates* (see ``templates``), and their windows are joined
on hash. All matches between a document and an item at the same offset form an *alignment*. An
alignment is a leak if its slots are *consistent*, meaning that item and document slot values map
one-to-one. Windows are also keyed by their plain words, so a copy is still detected when a change
of letter case affects which words are treated as names.

Document windows are pre-filtered in the reading task with a Bloom filter of the benchmark keys. The
filter has a bounded size and is only an optimization: the join determines the result, regardless of
benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    least,
    lit,
    min_by,
    size,
    struct,
    try_divide,
)

from quayside.llm.corpus import Columns, map_texts, select_texts
from quayside.llm.templates import TemplatedWords
from quayside.llm.words import window_hashes
from quayside.operators.joins import skew_safe_join
from quayside.session import materialize

_WINDOWS_SCHEMA = "doc_id long, position long, key long, slots array<long>"
_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_WORDS = 1 << 21
# Offsets of the three 6-bit fields in a key that select which bits to set in its filter word.
_BLOOM_BIT_SHIFTS = (46, 52, 58)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_item_words: int = 6,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Find passages in ``docs`` that match a ``window`` of a ``benchmark`` item's template.

    ``benchmark`` has an integer ``item_id`` and a ``text``. The result has ``doc_id``, ``item_id``,
    and the passage's ``first_word``, ``last_word``, ``n_windows``, ``consistency`` and
    ``is_reworded`` (true if any slot changed). Consistency is the smaller of the two sides'
    distinct slot value counts divided by the number of distinct value pairs; 1 means a one-to-one
    mapping. A verbatim window match is always a leak.

    Items shorter than a window must match in full. Items with null text or fewer than
    ``min_item_words`` words, and templates that are mostly slots, are ignored because they would
    match by chance. When items share a window and its slot pattern, only the lowest id is reported,
    so common wording does not fan out in the join. Rows that share an id are reported together,
    and duplicates are reported once.
    """
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    extract_windows = partial(
        _extract_benchmark_windows, window, min(min_item_words, window)
    )
    benchmark_windows = materialize(
        map_texts(items, extract_windows, f"{_WINDOWS_SCHEMA}, pattern long")
        .groupBy("key", "pattern")
        .agg(F.min(struct("doc_id", "position", "slots")).alias("item")),
        "benchmark-windows",
    )
    num_windows, widths = benchmark_windows.agg(
        count("*"), collect_set(size("item.slots"))
    ).first()
    extract_candidates = partial(
        _extract_candidate_windows,
        widths or [window],
        _build_bloom_filter(benchmark_windows, num_windows),
    )
    matches = skew_safe_join(
        map_texts(select_texts(docs), extract_candidates, _WINDOWS_SCHEMA),
        benchmark_windows,
        ["key"],
    )

    slot_pairs = arrays_zip(
        col("item.slots").alias("theirs"), col("slots").alias("ours")
    )
    offset = (col("position") - col("item.position")).alias("offset")
    alignments = (
        matches.withColumn(
            "pairs", F.filter(slot_pairs, lambda pair: pair["theirs"] != 0)
        )
        .groupBy("doc_id", col("item.doc_id").alias("item_id"), offset)
        .agg(
            F.min("position").alias("first_word"),
            F.max(col("position") + size("slots") - 1).alias("last_word"),
            size(collect_set("position")).cast("long").alias("n_windows"),
            array_distinct(flatten(collect_set("pairs"))).alias("pairs"),
            bool_or(col("slots") == col("item.slots")).alias("has_copied_window"),
        )
    )
    distinct_counts = [
        size(array_distinct(f"pairs.{side}")) for side in ("theirs", "ours")
    ]
    consistency = coalesce(try_divide(least(*distinct_counts), size("pairs")), lit(1.0))
    return alignments.filter(
        col("has_copied_window") | (consistency >= min_consistency)
    ).select(
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        "n_windows",
        consistency.alias("consistency"),
        (col("pairs.theirs") != col("pairs.ours")).alias("is_reworded"),
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the ``find_leaks`` totals for each row of ``docs``.

    ``item_id`` is the item with the longest leak, with ties broken by lowest id. It is null for
    clean documents.
    """
    totals = leaks.groupBy("doc_id").agg(
        count("*").alias("n_leaks"),
        count_if("is_reworded").alias("n_reworded"),
        F.sum("n_windows").alias("n_windows"),
        min_by("item_id", struct(-col("n_windows"), "item_id")).alias("item_id"),
    )
    count_columns = ["n_leaks", "n_reworded", "n_windows"]
    return (
        skew_safe_join(select_texts(docs).select("doc_id"), totals, ["doc_id"], "left")
        .fillna(0, count_columns)
        .select(
            "doc_id",
            (col("n_leaks") > 0).alias("contaminated"),
            *count_columns,
            "item_id",
        )
    )


def _keyed_windows(
    templates: TemplatedWords, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (valid start mask, window keys, slot values) for templates, then for plain words."""
    is_valid_start = templates.words.starts_window(width)
    is_distinctive = 2 * templates.slots_in_windows(width) <= width
    yield is_valid_start & is_distinctive, window_hashes(
        templates.tokens, width
    ), templates.slots
    yield is_valid_start, ~window_hashes(templates.plain, width), np.zeros_like(
        templates.slots
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    templates: TemplatedWords,
    width: int,
    starts: np.ndarray,
    keys: np.ndarray,
    slots: np.ndarray,
) -> pa.RecordBatch:
    slot_values = slots[starts[:, None] + np.arange(width)].view(np.int64).ravel()
    columns = {
        "doc_id": batch["doc_id"].take(templates.words.text_index[starts]),
        "position": templates.words.position[starts],
        "key": keys[starts].view(np.int64),
        "slots": pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * width, slot_values
        ),
    }
    return pa.record_batch(columns)


def _extract_benchmark_windows(
    window: int, min_width: int, batch: pa.RecordBatch, texts: list[bytes]
) -> Columns:
    templates = TemplatedWords(texts)
    window_batches = []
    widths = np.repeat(
        np.minimum(templates.words.counts, window), templates.words.counts
    )
    recurrences = templates.slot_recurrences()
    for width in range(min_width, window + 1):
        for is_valid_start, keys, slots in _keyed_windows(templates, width):
            starts = np.flatnonzero(is_valid_start & (widths == width))
            patterns = window_hashes(recurrences * (slots != 0), width)[starts].view(
                np.int64
            )
            windows = _build_window_batch(batch, templates, width, starts, keys, slots)
            window_batches.append(windows.append_column("pattern", pa.array(patterns)))
    return _batches_to_columns(window_batches)


def _extract_candidate_windows(
    widths: list[int],
    bloom_filter: Broadcast,
    batch: pa.RecordBatch,
    texts: list[bytes],
) -> Columns:
    templates = TemplatedWords(texts)
    window_batches = []
    for width in widths:
        for is_valid_start, keys, slots in _keyed_windows(templates, width):
            starts = np.flatnonzero(
                is_valid_start & _might_contain(bloom_filter.value, keys.view(np.int64))
            )
            window_batches.append(
                _build_window_batch(batch, templates, width, starts, keys, slots)
            )
    return _batches_to_columns(window_batches)


def _batches_to_columns(batches: list[pa.RecordBatch]) -> Columns:
    names = batches[0].schema.names
    return {
        name: pa.concat_arrays([batch[name] for batch in batches]) for name in names
    }


def _build_bloom_filter(benchmark_windows: DataFrame, num_keys: int) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MiB. Each key sets 3 bits in one word."""
    num_words = min(
        _MAX_FILTER_WORDS, 1 << (num_keys * _FILTER_BITS_PER_KEY // 64).bit_length()
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    nonzero_words = (
        benchmark_windows.groupBy(col("key").bitwiseAND(num_words - 1).alias("word"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return benchmark_windows.sparkSession.sparkContext.broadcast(words)


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys & (len(bloom_filter) - 1)]
    all_bits_set = 1
    for shift in _BLOOM_BIT_SHIFTS:
        all_bits_set &= words >> (keys >> shift & 63)
    return all_bits_set.astype(bool)
