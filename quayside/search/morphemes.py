"""Korean morphological analysis and part-of-speech tagging with a corpus-derived lexicon.

Product names contain many brands and neologisms that general dictionaries lack, but a word that
is part of a compound in one name usually appears on its own in many others. Nouns are therefore
learned from the corpus, following Koehn and Knight (2003). A span is split if it can be segmented
into words that are each more frequent than the span, plus closed-class particles, affixes and
endings in a grammatically valid order. Inflections fused within a syllable are not decomposed.

Many nouns can also be parsed as a verb stem plus an ending. Corpus frequency disambiguates these
too: a real verb occurs at least as often with other endings, while a noun does not.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    md5,
    pandas_udf,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.operators.joins import skew_safe_join
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.search.analysis import HANGUL, DictionaryAnalyzer
from quayside.session import materialize

# Part-of-speech tags indexed by the product mapping. Excludes verbs and adjectives (V),
# their endings (E) and symbols (S).
INDEXED_TAGS = (
    "UNK",
    "EP",
    "I",
    "J",
    "M",
    "N",
    "SL",
    "SH",
    "SN",
    "VCP",
    "XP",
    "XS",
    "XR",
)

# Common closed-class morphemes, plus verb stems that are frequent in product names.
CLOSED_CLASSES = {
    "J": "은 는 이 가 을 를 의 에 에서 에게 와 과 도 만 로 으로 부터 까지 보다 처럼",
    "VCP": "이",
    "XP": "무 초 고 저 신 생 대 소",
    "XS": "용 형 들 님 적 하 한 되",
    "EP": "았 었 였 겠 시",
    "E": "다 고 는 은 게 기 며 면 어 아 요 어요 아요 습니다",
    "V": "좋 작 많 없 있 맑 밝 넓 먹 입 쓰 씻 닦 담 바르 마시 뿌리",
    "M": "새 더 잘 아주 매우 모든",
    "I": "우와 어머",
}
# Verb endings that are also common final syllables of nouns.
AMBIGUOUS_ENDINGS = "다 고 게 기 면 어 아 요".split()
# Suffixes that derive a verb from a noun. No other suffix can take an ending.
VERBAL_SUFFIXES = ("하", "되")
# The tags that may follow each tag within a word.
ALLOWED_TAG_TRANSITIONS = {
    "start": {"XP", "N", "V", "M", "I"},
    "XP": {"N"},
    "N": {"N", "XS", "J", "VCP", "end"},
    "XS": {"N", "J", "VCP", "EP", "E", "end"},
    "J": {"J", "end"},
    "VCP": {"EP", "E"},
    "V": {"EP", "E"},
    "EP": {"EP", "E"},
    "E": {"N", "J", "end"},
    "M": {"end"},
    "I": {"end"},
}
# Allowed lengths of a learned noun, in syllables.
NOUN_LENGTHS = range(2, 9)

_CLOSED_CLASS_ENTRIES = sorted(
    (surface, tag)
    for tag, surfaces in CLOSED_CLASSES.items()
    for surface in surfaces.split()
)
_CLOSED_CLASS_BY_INITIAL = {
    initial: list(entries)
    for initial, entries in groupby(
        _CLOSED_CLASS_ENTRIES, key=lambda entry: entry[0][0]
    )
}
_SPAN_KEYS = ["stretch_key", "follows_word"]
MORPHEMES_TYPE = "array<struct<text: string, tag: string>>"


def analyze_morphemes(
    documents: DataFrame,
    field: str,
    dictionary: DictionaryAnalyzer,
    keep: Collection[str] = INDEXED_TAGS,
) -> DataFrame:
    """Return ``doc_id`` with a field's ordered ``morphemes`` and their ``pos_tags``.

    Korean user dictionary words are tagged as nouns (N). A span that cannot be segmented is a noun
    if it occurs more than once and unknown (UNK) otherwise. Latin, Han and digit runs are tagged
    SL, SH and SN.
    """
    return analyze_spans(documents, field, dictionary, _segment_spans, keep)


def analyze_spans(
    documents: DataFrame,
    field: str,
    dictionary: DictionaryAnalyzer,
    segmenter: Callable[[DataFrame], DataFrame],
    keep: Collection[str],
) -> DataFrame:
    """Pre-tokenize a field by script and dictionary word, then segment the remaining spans.

    ``segmenter`` receives each distinct Hangul span once, as ``text`` with its ``count``, and adds
    the ``morphemes`` column.
    """
    tokens = _pretokenize(documents, field, dictionary)
    spans = materialize(
        tokens.where(col("tag").isNull()).groupBy(*_SPAN_KEYS, "text").count(),
        "stretches",
    )
    morphemes = coalesce("morphemes", array(struct("text", "tag")))
    filtered_morphemes = F.filter(
        morphemes, lambda morpheme: morpheme["tag"].isin(list(keep))
    )
    sorted_tokens = sort_array(
        collect_list(struct("place", filtered_morphemes.alias("kept")))
    )
    return (
        skew_safe_join(
            tokens,
            segmenter(spans).select(*_SPAN_KEYS, "morphemes"),
            _SPAN_KEYS,
            "left",
        )
        .groupBy("doc_id")
        .agg(flatten(sorted_tokens["kept"]).alias("found"))
        .select(
            "doc_id",
            col("found.text").alias("morphemes"),
            col("found.tag").alias("pos_tags"),
        )
    )


def to_morpheme_array(analyses: Iterable[list[tuple[str, str]] | None]) -> pa.Array:
    """Convert lists of (text, tag) pairs to an Arrow array matching ``MORPHEMES_TYPE``."""
    return pa.array(
        analyses, pa.list_(pa.struct({"text": pa.string(), "tag": pa.string()}))
    )


def _pretokenize(
    documents: DataFrame, field: str, dictionary: DictionaryAnalyzer
) -> DataFrame:
    """Split text by script and dictionary word. Only unmatched Hangul spans have a null ``tag``."""
    script_patterns = {"SL": "[A-Za-z]", "SH": r"\p{IsHan}", "SN": "[0-9]"}
    run_pattern = "|".join(f"{pattern}++" for pattern in script_patterns.values())
    tokens, text = col("pieces"), col("text")
    tag = when(text.rlike(HANGUL), when(dictionary.is_word(text), "N"))
    for script_tag, pattern in script_patterns.items():
        tag = tag.when(text.rlike(pattern), script_tag)
    tokens_with_context = transform(
        tokens,
        lambda token, position: struct(
            position.alias("place"),
            token.alias("text"),
            coalesce(get(tokens, position - 1).rlike(HANGUL), lit(False)).alias(
                "follows_word"
            ),
        ),
    )
    segments = dictionary.segment(
        _normalize_nfc(field), others=f"{run_pattern}|(?s:.)", cut_latin=True
    )
    return (
        repartition_for_parallelism(documents, "doc_id")
        .select("doc_id", segments.alias("pieces"))
        .select(
            "doc_id",
            inline_outer(
                F.filter(tokens_with_context, lambda token: token["text"] != " ")
            ),
        )
        .withColumns({"tag": tag.when(text.isNotNull(), "S"), "stretch_key": md5(text)})
    )


def _normalize_nfc(field: str) -> Column:
    """Normalize text to Unicode NFC, which composes Hangul jamo into syllables."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize(field)


def _segment_spans(stretches: DataFrame) -> DataFrame:
    """Segment each distinct span into ``morphemes``."""
    words = (
        stretches.dropna()
        .groupBy("stretch_key", "text")
        .agg(F.sum("count").alias("frequency"))
    )
    syllables = col("syllables")
    start = col("start")
    size = col("size")
    substrings = (
        words.withColumn("syllables", split("text", ""))
        .withColumn("start", explode(sequence(lit(0), F.size(syllables) - 1)))
        .withColumn("size", explode(lit(list(NOUN_LENGTHS))))
        .where(start + size <= F.size(syllables))
        .select(
            "stretch_key",
            "frequency",
            start,
            array_join(F.slice(syllables, start + 1, size), "").alias("noun"),
        )
    )
    lexicon = words.select(
        col("text").alias("noun"), col("frequency").alias("noun_frequency")
    )
    nouns = (
        skew_safe_join(substrings, lexicon, ["noun"])
        .where(col("noun_frequency") > col("frequency"))
        .groupBy("stretch_key")
        .agg(collect_list(struct("start", "noun", "noun_frequency")).alias("nouns"))
    )

    segment_span = partial(best_split, lookalikes=_find_false_verb_forms(words))

    @arrow_udf(MORPHEMES_TYPE)
    def segment_batch(
        texts: pa.Array, follows_word: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        paths = map(
            segment_span,
            texts.to_pylist(),
            follows_word.to_pylist(),
            candidates.to_pylist(),
        )
        return to_morpheme_array(paths)

    fallback = struct(
        "text", when(col("frequency") > 1, "N").otherwise("UNK").alias("tag")
    )
    return (
        words.join(stretches.select(_SPAN_KEYS), "stretch_key")
        .join(nouns, "stretch_key", "left")
        .select(
            *_SPAN_KEYS,
            coalesce(
                segment_batch("text", "follows_word", "nouns"), array(fallback)
            ).alias("morphemes"),
        )
    )


def _find_false_verb_forms(words: DataFrame) -> set[str]:
    """Return the ambiguous stem + ending forms with too little corpus evidence of being verbs."""
    stems = CLOSED_CLASSES["V"].split()
    endings = CLOSED_CLASSES["E"].split()
    inflections = [
        tense + ending
        for tense in ("", *CLOSED_CLASSES["EP"].split())
        for ending in endings
    ]
    forms = [stem + inflection for stem, inflection in product(stems, inflections)]
    frequency = Counter(
        dict(words.where(col("text").isin(forms))["text", "frequency"].collect())
    )
    false_verbs = set()
    for stem in stems:
        verb_count = sum(
            frequency[stem + ending]
            for ending in inflections
            if ending not in AMBIGUOUS_ENDINGS
        )
        ambiguous_forms = [stem + ending for ending in AMBIGUOUS_ENDINGS]
        false_verbs |= {
            form for form in ambiguous_forms if max(frequency[form], 1) > verb_count
        }
    return false_verbs


class _PartialSegmentation(NamedTuple):
    """A segmentation of a span prefix. Its cost favors fewer, then more frequent, morphemes."""

    part_count: int
    rarity: float
    last_part: str
    last_tag: str
    before: _PartialSegmentation | None

    def cost(self) -> tuple:
        return self.part_count, self.rarity, self.last_part, self.last_tag

    def admits(self, tag: str) -> bool:
        if self.last_tag == "XS" and tag in ("EP", "E"):
            return self.last_part in VERBAL_SUFFIXES
        return tag in ALLOWED_TAG_TRANSITIONS[self.last_tag]


def best_split(
    text: str,
    follows_word: bool,
    nouns: list[dict] | None,
    lookalikes: Collection[str] = (),
) -> list[tuple[str, str]] | None:
    """Return the valid segmentation with the fewest, then most frequent, morphemes, or None.

    ``nouns`` lists the learned nouns in ``text`` with their start offsets. ``lookalikes`` are
    verb-like forms to treat as nouns at any position.
    """
    entries_by_start = defaultdict(list)
    for entry in nouns or ():
        entries_by_start[entry["start"]].append(
            (entry["noun"], "N", -math.log(entry["noun_frequency"]))
        )
    for start, syllable in enumerate(text):
        entries = _CLOSED_CLASS_BY_INITIAL.get(syllable, [])
        forms = [
            surface + ending
            for surface, tag in entries
            if tag == "V"
            for ending in AMBIGUOUS_ENDINGS
        ]
        entries = entries + [(form, "N") for form in forms if form in lookalikes]
        entries_by_start[start] += [
            (surface, tag, 0.0)
            for surface, tag in entries
            if text.startswith(surface, start)
        ]

    # Viterbi algorithm: keep the best segmentation for each end position and last tag.
    initial_tag = "N" if follows_word else "start"
    best = defaultdict(
        dict, {0: {initial_tag: _PartialSegmentation(0, 0.0, "", initial_tag, None)}}
    )
    for start in range(len(text)):
        for prev, (surface, tag, word_cost) in product(
            best[start].values(), entries_by_start[start]
        ):
            if prev.admits(tag):
                candidate = _PartialSegmentation(
                    prev.part_count + 1, prev.rarity + word_cost, surface, tag, prev
                )
                best_by_tag = best[start + len(surface)]
                best_by_tag[tag] = min(
                    best_by_tag.get(tag, candidate),
                    candidate,
                    key=_PartialSegmentation.cost,
                )

    complete_paths = [path for path in best[len(text)].values() if path.admits("end")]
    node = min(complete_paths, key=_PartialSegmentation.cost, default=None)
    morphemes = []
    while node and node.before:
        morphemes.append((node.last_part, node.last_tag))
        node = node.before
    return morphemes[::-1] or None
