"""Text analyzers that tokenize text and map each token to its index terms."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    forall,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    when,
)

from quayside.functions.columns import ColumnOrName, to_column
from quayside.search.lookups import hashed_lookup, merge_phrases

# The dictionary is shipped to every task, so its size is capped.
MAX_RULES = 500_000

HANGUL = "[가-힣]"


class Analyzer(Protocol):
    def tokens(self, text: ColumnOrName) -> Column:
        """Return the tokens of ``text`` in order, or an empty array for null."""

    def matching_terms(self, token: Column) -> Column:
        """Return the distinct terms under which a document token is indexed."""

    def settings(self) -> dict:
        """Return the JSON-serializable settings that ``restore_analyzer`` needs."""


def restore_analyzer(settings: dict) -> Analyzer:
    """Recreate an analyzer from its saved settings."""
    if not settings:
        return StandardAnalyzer()
    return DictionaryAnalyzer(settings["words"], settings["synonyms"])


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(coalesce(to_column(text), lit("")), lit(pattern), 0)


class StandardAnalyzer:
    """Extracts lowercased runs of Unicode letters and decimal digits. No stemming or stop words."""

    def tokens(self, text: ColumnOrName) -> Column:
        return _extract_matches(lower(text), r"[\p{L}\p{Nd}]+")

    def matching_terms(self, token: Column) -> Column:
        return array(token)

    def settings(self) -> dict:
        return {}


class DictionaryAnalyzer:
    """Tokenizes mixed Korean and Latin names with a user dictionary, then applies synonyms.

    The synonym rule ``a,b c=>d`` replaces the token ``a`` or the adjacent tokens ``b c`` with
    ``d``. If several rules share a source, the first takes precedence. The rule ``a,b,c`` makes
    its terms equivalent. Case is preserved.
    """

    def __init__(self, words: Iterable[str] = (), synonyms: Sequence[str] = ()):
        self.words = sorted(set(words))
        self._synonyms = list(synonyms)
        self.replacements: dict[str, str] = {}
        groups: dict[str, set[str]] = defaultdict(set)
        for rule in synonyms:
            sources, arrow, target = rule.partition("=>")
            terms = [term.strip(" ") for term in sources.split(",") if term.strip(" ")]
            for term in terms:
                if arrow:
                    self.replacements.setdefault(
                        re.sub(" +", " ", term), target.strip(" ")
                    )
                else:
                    groups[term].update(terms)
        self.equivalents = {term: sorted(group) for term, group in groups.items()}

    @classmethod
    def from_rules(
        cls, rules: DataFrame, include_drafts: bool = False
    ) -> DictionaryAnalyzer:
        """Load ``rule_no, rule_kind, rule_text`` rows of kind word, synonym or optionally draft."""
        rows = sorted(
            rules.select("rule_no", "rule_kind", "rule_text").take(MAX_RULES + 1)
        )
        if len(rows) > MAX_RULES:
            raise ValueError(f"a dictionary may have at most {MAX_RULES} rules")
        active_kinds = {"synonym", "draft"} if include_drafts else {"synonym"}
        return cls(
            [text for _, kind, text in rows if kind == "word"],
            [text for _, kind, text in rows if kind in active_kinds],
        )

    def segment(
        self,
        text: ColumnOrName,
        others: str = "[A-Za-z]++|[0-9]++",
        cut_latin: bool = False,
    ) -> Column:
        """Extract runs of Hangul, ASCII letters or digits, splitting Hangul on dictionary words.

        Matching is leftmost-longest, and unmatched text between words stays a single token.
        ``others`` is the regex for non-Hangul tokens. With ``cut_latin``, a Latin run is also split
        if it consists entirely of dictionary words, e.g. ``mlx`` into ``ml`` and ``x``.
        """
        runs = _extract_matches(text, f"{HANGUL}++|{others}")
        script_pattern = f"{HANGUL}+|[A-Za-z]+" if cut_latin else f"{HANGUL}+"
        words = [word for word in self.words if re.fullmatch(script_pattern, word)]

        def split_run(run: Column) -> Column:
            segments = merge_phrases(split(run, ""), words, "", join_rest=True)
            should_split = run.rlike(HANGUL)
            if cut_latin:
                should_split |= run.rlike("[A-Za-z]") & forall(
                    segments, lambda x: self.is_word(x)
                )
            return when(should_split, segments).otherwise(array(run))

        return flatten(transform(runs, split_run)) if words else runs

    def is_word(self, token: Column) -> Column:
        return hashed_lookup(
            token, dict.fromkeys(self.words, True), "boolean"
        ).isNotNull()

    def replace_synonyms(self, tokens: ColumnOrName) -> Column:
        """Apply one-way synonym rules in one left-to-right pass, preferring the longest match."""
        phrases = [source.split(" ") for source in self.replacements if " " in source]
        return transform(
            merge_phrases(to_column(tokens), phrases, " ") if phrases else tokens,
            lambda token: coalesce(
                hashed_lookup(token, self.replacements, "string"), token
            ),
        )

    def expand_synonyms(self, tokens: ColumnOrName) -> Column:
        """Expand each token into all of its matching terms."""
        return flatten(transform(tokens, lambda token: self.matching_terms(token)))

    def tokens(self, text: ColumnOrName) -> Column:
        return self.replace_synonyms(self.segment(text))

    def matching_terms(self, token: Column) -> Column:
        return coalesce(
            hashed_lookup(token, self.equivalents, "array<string>"), array(token)
        )

    def settings(self) -> dict:
        return {"words": self.words, "synonyms": self._synonyms}
