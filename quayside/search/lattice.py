"""Lattice-based Korean morphological analysis for names written as natural-language sentences.

The candidates for a Hangul span are all dictionary entries that occur in it, plus every short
substring as an unknown word. The analysis is the path that minimizes the sum of word costs and
part-of-speech connection costs (Kudo et al., 2004). Candidates come from a join with the
dictionary, so its size is not limited. Each distinct span is segmented only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
)

from quayside.operators.joins import skew_safe_join
from quayside.search.analysis import DictionaryAnalyzer
from quayside.search.morphemes import (
    INDEXED_TAGS,
    MORPHEMES_TYPE,
    analyze_spans,
    to_morpheme_array,
)

# Sentinel tag for the start and end of a span (BOS/EOS) in the connection cost table.
EDGE = "EDGE"
UNKNOWN_TAG = "UNK"
# Costs for unknown words of 1, 2, ... syllables: above any single entry, below two rare entries.
UNKNOWN_COSTS = (7500, 8000, 8500, 10000, 12000, 14000, 16000, 18000)
# Fallback for tag pairs missing from the connection cost table.
DEFAULT_CONNECTION_COST = 20_000
# Connection costs are shipped to every task. Their number is bounded by the tag count squared.
MAX_CONNECTION_ENTRIES = 1_000_000


def analyze_by_dictionary(
    documents: DataFrame,
    field: str,
    entries: DataFrame,
    connections: DataFrame,
    keep: Collection[str] = INDEXED_TAGS,
) -> DataFrame:
    """Return ``doc_id`` with a field's ordered ``morphemes`` whose ``pos_tags`` are in ``keep``.

    ``entries`` has ``surface, pos_tag, word_cost`` and ``connections`` has ``left_tag, right_tag,
    link_cost``. The text may omit spaces, and spans may be any length. Latin, Han and digit runs
    are tagged SL, SH and SN.
    """
    rows = connections.select("left_tag", "right_tag", "link_cost").take(
        MAX_CONNECTION_ENTRIES + 1
    )
    if len(rows) > MAX_CONNECTION_ENTRIES:
        raise ValueError(f"there may be at most {MAX_CONNECTION_ENTRIES} link costs")
    connection_costs = {(left, right): cost for left, right, cost in rows}
    segmenter = partial(_segment_spans, entries, connection_costs)
    return analyze_spans(documents, field, DictionaryAnalyzer(), segmenter, keep)


def find_lowest_cost_path(
    text: str,
    matches: list[dict] | None,
    connection_costs: Mapping[tuple[str, str], int],
) -> list[tuple[str, str]]:
    """Run Viterbi over a span's dictionary ``matches`` and return its (morpheme, tag) pairs."""
    entries_by_start = defaultdict(list)
    for entry in matches or ():
        entries_by_start[entry["start"]].append(
            (entry["size"], entry["pos_tag"], entry["word_cost"])
        )
    unknown_entries = [
        (size, UNKNOWN_TAG, cost) for size, cost in enumerate(UNKNOWN_COSTS, 1)
    ]
    # best[end][tag] = (minimum cost, start of the last morpheme, previous tag)
    best = defaultdict(dict, {0: {EDGE: (0, 0, EDGE)}})

    def find_best_predecessor(position: int, tag: str) -> tuple[int, str]:
        return min(
            (
                cost + connection_costs.get((prev_tag, tag), DEFAULT_CONNECTION_COST),
                prev_tag,
            )
            for prev_tag, (cost, _, _) in best[position].items()
        )

    for start in range(len(text)):
        for size, tag, word_cost in (
            entries_by_start[start] + unknown_entries[: len(text) - start]
        ):
            cost, prev_tag = find_best_predecessor(start, tag)
            candidate = (cost + word_cost, start, prev_tag)
            best[start + size][tag] = min(
                candidate, best[start + size].get(tag, candidate)
            )

    path, end, tag = [], len(text), find_best_predecessor(len(text), EDGE)[1]
    while end:
        _, start, prev_tag = best[end][tag]
        path.append((text[start:end], tag))
        end, tag = start, prev_tag
    return path[::-1]


def _segment_spans(
    entries: DataFrame,
    connection_costs: Mapping[tuple[str, str], int],
    stretches: DataFrame,
) -> DataFrame:
    lexicon = entries.groupBy("surface", "pos_tag").agg(
        F.min("word_cost").alias("word_cost")
    )
    max_word_length = entries.agg(F.max(length("surface"))).first()[0] or 1
    spans = stretches.dropna()
    syllables = col("syllables")
    start = col("start")
    size = col("size")
    sizes = sequence(lit(1), least(lit(max_word_length), F.size(syllables) - start))
    substrings = (
        spans.withColumn("syllables", split("text", ""))
        .withColumn("start", explode(sequence(lit(0), F.size(syllables) - 1)))
        .withColumn("size", explode(sizes))
        .withColumn("surface", array_join(F.slice(syllables, start + 1, size), ""))
    )
    span_matches = (
        skew_safe_join(substrings, lexicon, ["surface"])
        .groupBy("stretch_key")
        .agg(collect_list(struct(start, size, "pos_tag", "word_cost")).alias("found"))
    )

    @arrow_udf(MORPHEMES_TYPE)
    def segment_batch(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), candidates.to_pylist())
        return to_morpheme_array(
            find_lowest_cost_path(text, matches, connection_costs)
            for text, matches in pairs
        )

    return spans.join(span_matches, "stretch_key", "left").withColumn(
        "morphemes", segment_batch("text", "found")
    )
