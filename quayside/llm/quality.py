"""Quality filtering using count-based heuristics and per-language perplexity bounds.

A Kneser-Ney model is trained on all known-good documents, and every document is then scored by
joining against it. High perplexity indicates garbled text, lists or the wrong language; low
perplexity indicates boilerplate and repetition. The bounds are estimated from the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from quayside.llm.arrays import search_sorted_keys
from quayside.llm.blocks import BLOCK_BYTES, LOW_DISK_USAGE_CONF, Block, TextBlocks
from quayside.llm.corpus import Columns, select_texts
from quayside.llm.kneser_ney import KneserNey, ScoredWords
from quayside.llm.substrings import remove_repeats
from quayside.llm.words import WHITESPACE_BYTES, Words, extend_hashes, window_hashes
from quayside.operators.joins import skew_safe_join, union_by_name
from quayside.session import IterationMaterializer, materialize, scoped_settings

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
_COPIED_PASSAGE_WORDS = 8
# The model join shuffles several times the input size, so documents are scored in multiple passes.
_SCORING_PASSES = 5
# Small input splits spread materialized texts across all task slots on read, avoiding a shuffle.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Each language's accepted band is centered on its median log-perplexity. Its half-width is
    ``band_spreads`` times the distance to the nearer quartile, which is robust to one-sided
    outliers. To stop a large group of duplicates from collapsing the band, it also spans at least
    a factor of ``min_band_factor`` in perplexity in each direction, and at least ``min_band_share``
    of the distance to the score of a fully out-of-vocabulary text. That distance grows with the
    model's coverage.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_spreads: float = 8.0
    min_band_factor: float = 5.0
    min_band_share: float = 0.5


def train_model(
    docs: DataFrame, good_ids: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> KneserNey:
    """Train a per-``lang`` model on the documents whose ``doc_id`` is in ``good_ids``.

    Duplicate rows and passages repeated across documents are deduplicated first so that the model
    does not memorize them. ``block_bytes`` is the amount of text a task holds at a time.
    """
    spark = docs.sparkSession
    materializer = IterationMaterializer("training-texts")
    training_docs = _with_language(docs).join(
        good_ids.select("doc_id"), "doc_id", "left_semi"
    )
    with scoped_settings(spark, LOW_DISK_USAGE_CONF):
        training_docs = materializer.store(training_docs.distinct())
    with scoped_settings(spark, LOW_DISK_USAGE_CONF | _SMALL_SPLITS_CONF):
        deduped_docs = remove_repeats(
            training_docs, _COPIED_PASSAGE_WORDS, block_bytes, carried=["lang"]
        )
        deduped_docs = materializer.store(deduped_docs.select("doc_id", "text", "lang"))
        model = KneserNey.train(deduped_docs, order, block_bytes=block_bytes)
    materializer.discard()
    return model


def compute_quality_metrics(
    docs: DataFrame, model: KneserNey, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the ``COUNT_COLUMNS`` and ``log_perplexity`` (base e) per row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in trigrams that occur more than once in the text.
    ``unknown_log_perplexity`` is the score of a fully out-of-vocabulary text. The result is
    materialized eagerly.
    """
    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    score_fields = "log_perplexity double, unknown_log_perplexity double"
    schema = f"doc_id long, lang string, {count_fields}, {score_fields}"
    blocks = TextBlocks(_with_language(docs), block_bytes, carried=["lang"])
    with scoped_settings(docs.sparkSession, LOW_DISK_USAGE_CONF):
        batches = (
            model.score(batch, _compute_block_metrics, schema)
            for batch in blocks.waves(_SCORING_PASSES)
        )
        return union_by_name(
            materialize(batch, "quality-measures") for batch in batches
        )


def evaluate_quality(
    docs: DataFrame,
    model: KneserNey,
    rules: QualityRules = QualityRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``COUNT_COLUMNS``, ``base_failed``, ``kept``, drop ``reason`` and perplexity.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    The remaining texts determine their language's band, from ``min_perplexity`` to
    ``max_perplexity`` inclusive. A null ``lang`` is treated as a separate language. Languages the
    model was not trained on get null perplexities and are filtered on the counts alone. Duplicate
    rows are evaluated individually.
    """
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = compute_quality_metrics(docs, model, block_bytes)
    metrics = metrics.withColumn("base_failed", is_short | is_repetitive)

    # Rounding limits the exact percentile state to a few thousand histogram bins per language.
    quartiles = percentile(F.round("log_perplexity", 2), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[index] for index in range(3))
    quartile_margin = rules.band_spreads * least(median - q1, q3 - median)
    oov_margin = rules.min_band_share * (F.max("unknown_log_perplexity") - median)
    half_width = greatest(
        quartile_margin, oov_margin, lit(math.log(rules.min_band_factor))
    )
    bands = (
        metrics.filter(~col("base_failed"))
        .groupBy("lang")
        .agg((median - half_width).alias("lower"), (median + half_width).alias("upper"))
    )
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(col("log_perplexity") < col("lower"), "low_perplexity")
        .when(col("log_perplexity") > col("upper"), "high_perplexity")
    )
    return skew_safe_join(metrics, bands, ["lang"], "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        exp("log_perplexity").alias("perplexity"),
        exp("lower").alias("min_perplexity"),
        exp("upper").alias("max_perplexity"),
    )


def _with_language(docs: DataFrame) -> DataFrame:
    language = coalesce(col("lang").cast("string"), lit(""))
    return select_texts(docs, "lang").withColumn("lang", language)


def _compute_block_metrics(block: Block, scored: ScoredWords) -> Columns:
    words, texts = scored.words, block.texts
    log_perplexity = words.sum_by_text(-np.log(scored.chances)) / np.maximum(
        words.counts, 1
    )
    return {
        "doc_id": block.doc_ids,
        "lang": block.carried["lang"],
        "n_words": words.counts,
        "word_chars": [
            len(t.translate(None, WHITESPACE_BYTES + _UTF8_CONTINUATIONS))
            for t in texts
        ],
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": words.count_by_text(
            _repeated_window_mask(words, scored.hashes)
        ),
        "log_perplexity": pa.array(
            log_perplexity, mask=np.isnan(log_perplexity) | (words.counts == 0)
        ),
        "unknown_log_perplexity": -np.log(scored.unknown_chances),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(_REPEAT_WINDOW))
    keys = extend_hashes(
        window_hashes(hashes, _REPEAT_WINDOW), words.text_index.view(np.uint64)
    )[starts]
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    # Prefilter on each key's top 20 bits to skip the search for most windows.
    is_candidate_prefix = np.zeros(1 << 20, bool)
    is_candidate_prefix[repeated_keys >> 44] = True
    candidates = np.flatnonzero(is_candidate_prefix[(keys >> 44).view(np.int64)])
    repeated_starts = starts[
        candidates[search_sorted_keys(repeated_keys, keys[candidates])[0]]
    ]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
