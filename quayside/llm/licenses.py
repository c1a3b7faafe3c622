"""License scanning by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for a
*diagonal*: its position in the document minus its position in the template. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are merged, and the span they cover is then verified word by word.

Texts are never shuffled; only the few matches are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    when,
    xxhash64,
)

from quayside.llm.corpus import select_texts
from quayside.llm.license_texts import BASE_PHRASES, TEMPLATES, LicenseTemplate
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.sources.tables import literal_table

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java's regex engine matches listed characters in one lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
MAX_BROADCAST_WORDS = 500_000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Find every document span that is a verified match for one of the templates.

    The result has ``doc_id``, the ``template`` index, its ``label``, the zero-based ``first_word``
    and ``last_word``, and the ``score``: the number of words that match in order, divided by the
    template length or span length, whichever is greater. Diagonals up to ``max_drift`` words apart
    are merged, unless the template requires an exact match. In that case each occurrence is a
    separate span, even if it overlaps another.

    Texts with fewer than ``ngram_size`` words produce no spans. Rows that share an id are scanned
    separately and distinguished by ``text_hash``. Spans from duplicate rows are reported once.
    """
    template_ngrams = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, max_drift
    )
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    tokenized_docs = repartition_for_parallelism(select_texts(docs)).select(
        "doc_id", xxhash64("text").alias("text_hash"), words
    )
    # Also compare the n-gram text to rule out hash collisions.
    is_text_match = startswith(col("wording"), _ngram_text(col("place"), ngram_size))
    matches = (
        _explode_ngrams(tokenized_docs, ngram_size)
        .join(template_ngrams, "gram_hash")
        .filter(is_text_match)
    )

    group_keys = ["doc_id", "text_hash", "template"]
    vote = struct("place", "template_place")
    diagonals = matches.groupBy(
        *group_keys, "about", (col("place") - col("template_place")).alias("diagonal")
    ).agg(collect_set(vote).alias("votes"))

    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "about.drift"
    )
    bands = (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*group_keys, "about", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
        .filter(
            size("votes") * ngram_size / col("about.length") >= col("about.min_score")
        )
    )
    spans = bands.select(
        *group_keys,
        "about.*",
        inline(array(_verify_alignment(col("votes"), ngram_size))),
    )
    alignment_length = greatest("length", col("last_word") - col("first_word") + 1)
    return (
        spans.withColumn("score", col("matched") / alignment_length)
        .filter(col("score") >= col("min_score"))
        .select(*group_keys, "label", "first_word", "last_word", "score")
    )


def license_report(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Return ``n_words``, all matched ``labels`` and the best ``score`` for each row of ``docs``.

    For the templates that are also in ``base_templates``, the result includes the match count
    (``n_base``), the minimum and maximum start positions (``first_word`` and ``last_word``) and the
    ``base_labels``. Labels are deduplicated, sorted and comma-separated. Rows with no match,
    including null or empty texts, have empty labels, null start positions and a score of 0.
    """
    is_base = col("template").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )
    base_start = when(is_base, col("first_word").cast("long"))

    def concat_distinct_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_summary = (
        find_licenses(docs, templates)
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_distinct_labels(when(is_base, col("label"))).alias("base_labels"),
            concat_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = repartition_for_parallelism(select_texts(docs)).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return (
        word_counts.join(match_summary, ["doc_id", "text_hash"], "left")
        .drop("text_hash")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _explode_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its start (``place``) and ``gram_hash``."""
    last_start = size("words") - ngram_size
    positions = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "place"
    )
    ngram_words = [get("words", col("place") + offset) for offset in range(ngram_size)]
    return df.select("*", positions).withColumn("gram_hash", xxhash64(*ngram_words))


def _ngram_text(position: Column, ngram_size: int) -> Column:
    return concat(array_join(F.slice("words", position + 1, ngram_size), " "), lit(" "))


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_drift: int,
) -> DataFrame:
    rows = []
    for index, (label, text, min_score) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.lower())
        if len(words) < ngram_size:
            raise ValueError(f"a template needs at least {ngram_size} words: {text!r}")
        drift = 0 if min_score >= 1 else min(max_drift, len(words) // 4)
        metadata = {
            "label": label,
            "length": len(words),
            "min_score": min_score,
            "drift": drift,
        }
        rows.append((index, words, metadata))
    metadata = "struct<label: string, length: int, min_score: double, drift: int>"
    templates_df = literal_table(
        spark, rows, f"template int, words array<string>, about {metadata}"
    )
    ngrams = _explode_ngrams(templates_df, ngram_size).select(
        "gram_hash",
        "template",
        "about",
        col("place").alias("template_place"),
        _ngram_text(col("place"), ngram_size).alias("wording"),
    )
    can_broadcast = sum(len(words) for _, words, _ in rows) <= MAX_BROADCAST_WORDS
    return ngrams.hint("broadcast" if can_broadcast else "shuffle_hash")


def _verify_alignment(votes: Column, ngram_size: int) -> Column:
    """Scan the votes in document order and count the matched words that follow template order."""

    def build_state(
        first_word: Column,
        last_word: Column,
        template_last: Column,
        num_matched: Column,
    ) -> Column:
        return struct(
            first_word.alias("first_word"),
            last_word.alias("last_word"),
            template_last.alias("template_last"),
            num_matched.alias("matched"),
        )

    def extend_span(span: Column, vote: Column) -> Column:
        last_word = vote["place"] + ngram_size - 1
        template_last = vote["template_place"] + ngram_size - 1
        num_new_words = least(
            lit(ngram_size),
            last_word - span["last_word"],
            template_last - span["template_last"],
        )
        first_word = coalesce(span["first_word"], vote["place"])
        extended_span = build_state(
            first_word, last_word, template_last, span["matched"] + num_new_words
        )
        return when(num_new_words > 0, extended_span).otherwise(span)

    return aggregate(
        votes, build_state(lit(None).cast("int"), lit(-1), lit(-1), lit(0)), extend_span
    )
