"""Dictionary lookups as JVM expressions whose cost is independent of the number of rules.

Regex alternation and Spark map lookups are both linear scans, so either would slow down as rules
are added.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    crc32,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
)

from quayside.functions.columns import bind


def hashed_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Return the value for ``key``, or null, using a constant array of small hash buckets."""
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(get(hash_table, bucket_index), key)


def merge_phrases(
    tokens: Column,
    phrases: Iterable[Sequence[str]],
    separator: str,
    join_rest: bool = False,
) -> Column:
    """Merge ``tokens`` that form a phrase into one token, using leftmost-longest matching.

    With ``join_rest``, consecutive unmatched tokens are merged too. Tokens must not contain spaces.
    """
    phrases_by_size = defaultdict(dict)
    for phrase in phrases:
        phrases_by_size[len(phrase)][" ".join(phrase)] = str(len(phrase))
    sizes = sorted(phrases_by_size, reverse=True)

    def encode_tokens(token_array: Column) -> Column:
        """Prefix each token with the size of the longest phrase it starts, e.g. ``" 2:token"``."""

        def encode_token(token: Column, position: Column) -> Column:
            ngrams = {
                n: array_join(F.slice(token_array, position + 1, n), " ") for n in sizes
            }
            match_sizes = [
                hashed_lookup(ngrams[n], phrases_by_size[n], "string") for n in sizes
            ]
            return concat(lit(" "), coalesce(*match_sizes, lit("0")), lit(":"), token)

        return array_join(transform(token_array, encode_token), "")

    # Scanning the size prefixes left to right consumes whole phrases and skips overlapping matches.
    unmatched_pattern = "(?: 0:[^ ]++)" + ("++" if join_rest else "")
    pattern = "|".join(
        [unmatched_pattern, *(f" {n}:[^ ]++(?: [^ ]++){{{n - 1}}}" for n in sizes)]
    )
    return transform(
        regexp_extract_all(bind(tokens, encode_tokens), lit(pattern), 0),
        lambda segment: ltrim(regexp_replace(segment, r" \d++:", separator)),
    )
