"""Test text analysis, ranking and trending against brute-force reference implementations."""

import math
import random
import re
import shutil
import unicodedata
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from quayside.plans import search as plans
from quayside.search import trending
from quayside.search.analysis import DictionaryAnalyzer, StandardAnalyzer
from quayside.search.index import build_index, open_index
from quayside.search.lattice import (
    UNKNOWN_COSTS,
    analyze_by_dictionary,
    find_lowest_cost_path,
)
from quayside.search.morphemes import analyze_morphemes
from quayside.search.scoring import search
from quayside.sources.tables import read_table
from tests.support import assert_rows, at, evaluate, load, table, collect_tuples

REQUEST_SCHEMA = (
    "request_id string, request_kind string, q string, requested_at timestamp_ntz"
)
PRODUCT_SCHEMA = "doc_id string, product_name string, price int, prd_no string"


def test_user_words_are_segmented_by_leftmost_longest_match(spark):
    analyzer = DictionaryAnalyzer(["실버", "실버문", "문수건", "g", "a|b"])
    names = [
        "큰실버문수건 1.2kg",
        "실버실버g",
        "GOLD",
        unicodedata.normalize("NFD", "실버!"),
        None,
    ]
    expected = [
        ["큰", "실버문", "수건", "1", "2", "kg"],
        ["실버", "실버", "g"],
        ["GOLD"],
        [],
        [],
    ]
    assert evaluate(spark, analyzer.segment, names) == expected
    assert evaluate(spark, DictionaryAnalyzer().tokens, names[:1]) == [
        ["큰실버문수건", "1", "2", "kg"]
    ]


def test_one_way_synonyms_apply_in_one_pass(spark):
    analyzer = DictionaryAnalyzer(
        synonyms=[" a b , x => p", "a=>q", "b c,a a=>r", "x=>late", "p=>again", "u,v"]
    )
    expected = {
        "a b c": ["p", "c"],
        "a a a": ["r", "q"],
        "a bb x p": ["q", "bb", "p", "again"],
        "aa b A u": ["aa", "b", "A", "u"],
    }
    assert evaluate(spark, analyzer.tokens, list(expected)) == list(expected.values())


@pytest.mark.parametrize("more", [0, 1000])
def test_unrelated_rules_do_not_affect_synonym_expansion(spark, more):
    unrelated_rules = [f"a{i},b{i}" for i in range(more)]
    analyzer = DictionaryAnalyzer(
        synonyms=["tv=>smart tv", "smart tv,television", *unrelated_rules]
    )
    terms = evaluate(
        spark, lambda text: analyzer.expand_synonyms(analyzer.tokens(text)), ["tv"]
    )
    assert terms == [["smart tv", "television"]]


def test_large_dictionary_gives_same_results(spark, smallest_tables, tmp_path):
    def make_unused_word(number):
        return "".join(chr(0xD700 + int(digit)) for digit in f"{number:05}")

    rules = load(smallest_tables, "analyzer_rules")
    for rule_no in range(1000, 7000, 3):
        a, b, c = map(make_unused_word, range(rule_no, rule_no + 3))
        for offset, (kind, text) in enumerate(
            [("word", a), ("synonym", f"{a} {b}=>{c}"), ("synonym", f"{b},{c}")]
        ):
            rules.append(
                {"rule_no": rule_no + offset, "rule_kind": kind, "rule_text": text}
            )
    pq.write_table(pa.Table.from_pylist(rules), tmp_path / "analyzer_rules.parquet")
    for name in ("products.parquet", "search_requests.parquet"):
        shutil.copyfile(f"{smallest_tables}/{name}", tmp_path / name)
    for query in (
        plans.product_search,
        plans.zero_hit_queries,
        plans.expand_synonyms,
        plans.analyze_morphemes,
    ):
        assert_rows(
            query(spark, str(tmp_path)), collect_tuples(query(spark, smallest_tables))
        )


def test_failed_rebuild_preserves_existing_index(spark, tmp_path):
    documents_df = table(spark, [("1", "soap")], "doc_id string, text string")
    build_index(documents_df, ["text"], StandardAnalyzer(), tmp_path)
    with pytest.raises(Exception, match="lost"):
        build_index(
            documents_df.withColumn("text", raise_error("lost").cast("string")),
            ["text"],
            StandardAnalyzer(),
            tmp_path,
        )
    assert_rows(open_index(spark, tmp_path).terms, [("text", "soap", 1, 1)])


def best_field_bm25(documents, query, k):
    best_scores = {}
    for field in (0, 1):
        tokens_by_doc = {
            doc_id: fields[field].split()
            for doc_id, *fields in documents
            if fields[field]
        }
        mean_length = sum(map(len, tokens_by_doc.values())) / len(tokens_by_doc)
        doc_freq = Counter(
            token for tokens in tokens_by_doc.values() for token in set(tokens)
        )
        for doc_id, tokens in tokens_by_doc.items():
            score = sum(
                math.log(
                    1
                    + (len(tokens_by_doc) - doc_freq[token] + 0.5)
                    / (doc_freq[token] + 0.5)
                )
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))
                for token in query.split()
                if (term_freq := tokens.count(token))
            )
            if score:
                best_scores[doc_id] = max(score, best_scores.get(doc_id, 0))
    ranked_ids = sorted(
        best_scores, key=lambda doc_id: (-round(best_scores[doc_id], 6), doc_id)
    )
    return [
        (rank, doc_id, best_scores[doc_id])
        for rank, doc_id in enumerate(ranked_ids[:k], 1)
    ]


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("postings_per_shard", [20, 10_000])
def test_search_matches_brute_force_bm25(spark, tmp_path, postings_per_shard, k):
    rng = random.Random(k)
    vocabulary = [f"w{n}" for n in range(80)]

    def generate_text(max_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / n**1.3 for n in range(1, 81)],
                k=rng.randint(0, max_words),
            )
        )

    documents = [
        (f"d{n}", generate_text(3), generate_text(25) or None) for n in range(300)
    ]
    queries = [
        *(generate_text(6) for _ in range(150)),
        "unknown w0",
        " ".join(vocabulary[:41]),
    ]
    index = build_index(
        table(spark, documents, "doc_id string, a string, b string"),
        ["a", "b"],
        StandardAnalyzer(),
        tmp_path,
    )
    queries_df = table(spark, [*enumerate(queries), (-1, None)], "n int, q string")
    hits_df = search(index, queries_df, "q", k, postings_per_shard=postings_per_shard)
    expected = [
        (n, *hit)
        for n, query in enumerate(queries)
        for hit in best_field_bm25(documents, query, k)
    ]
    assert_rows(hits_df.select("n", "hit_rank", "doc_id", "score"), expected)


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_search_handles_null_ids_duplicate_ids_and_empty_text(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr("quayside.operators.joins.KEY_BUCKETS", buckets)
    documents = [
        ("a", "soap bar"),
        ("a", "soap bar"),
        ("b", "soap bar"),
        ("b", "soap bar box"),
    ]
    documents += [(None, "soap"), ("c", "soap"), ("d", None), ("e", "")]
    documents_df = table(spark, documents, "doc_id string, text string")
    index = build_index(documents_df, ["text"], StandardAnalyzer(), tmp_path)
    queries_df = table(
        spark, [("soap",), ("bar soap",), ("soap box box",), ("",), (None,)], "q string"
    )

    def score_term(doc_freq, term_freq, *doc_lengths):
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return sum(
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * n / 1.8))
            for n in doc_lengths
        )

    # Exact duplicates count as one document. Texts of different lengths that share an ID
    # each contribute to the score of both rows.
    soap_scores = {
        "a": score_term(5, 2, 2),
        "b": 2 * score_term(5, 1, 2, 3),
        "c": score_term(5, 1, 1),
    }
    bar_scores = {"a": score_term(3, 2, 2), "b": 2 * score_term(3, 1, 2, 3), "c": 0}
    scores = {
        "soap": soap_scores,
        "bar soap": {
            doc_id: soap_scores[doc_id] + bar_scores[doc_id] for doc_id in soap_scores
        },
        "soap box box": soap_scores
        | {"b": score_term(5, 1, 2, 3) + 2 * score_term(1, 1, 3)},
    }
    hits_df = search(index, queries_df, "q", 10, documents_df, postings_per_shard=2)
    assert_rows(
        hits_df.select("q", "doc_id", "text", "score"),
        [
            (q, *row, scores[q][row[0]])
            for q in scores
            for row in documents
            if row[0] in soap_scores
        ],
    )


@pytest.mark.parametrize(
    ("block_seconds", "ticks"),
    [(1, 2), (10, 2), (30, 2), (60, 2), (1, 1), (30, 1), (60, 10**6)],
)
def test_trending_matches_brute_force_for_any_block_size(spark, block_seconds, ticks):
    rng = random.Random(block_seconds)
    start = at("1969-12-31 23:58")
    lookback = timedelta(minutes=1)

    def generate_timestamp(ticks_per_second):
        seconds = rng.choice(
            [
                rng.randrange(240 * ticks_per_second) / ticks_per_second,
                rng.randrange(100, 104),
            ]
        )
        return start + timedelta(seconds=seconds)

    users = ["busy"] * 6 + ["quiet", "", None]
    products = [*"abcdefghijklmnop", *"aab", "", None]
    events = [
        (rng.choice(users), rng.choice(products), generate_timestamp(ticks))
        for _ in range(900)
    ]
    requests = [
        (n, rng.choice([*users, "stranger"]), generate_timestamp(max(ticks, 2)))
        for n in range(250)
    ]
    expected = []
    for n, user, requested_at in requests:
        counts = Counter(
            p
            for u, p, t in events
            if u == user
            and None not in (u, p)
            and requested_at - lookback <= t < requested_at
        )
        top_products = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected += [(n, rank, *item) for rank, item in enumerate(top_products, 1)]
    trending_df = trending.get_trending_per_request(
        table(
            spark,
            events,
            "user_name string, product_name string, logged_at timestamp_ntz",
        ),
        table(spark, requests, "n int, user_name string, requested_at timestamp_ntz"),
        lookback,
        k=3,
        block=timedelta(seconds=block_seconds),
    )
    assert_rows(
        trending_df.select("n", "trend_rank", "product_name", "search_count"), expected
    )


def get_tagged_morphemes(spark, names, user_words=(), **options):
    documents_df = table(spark, enumerate(names), "doc_id int, name string")
    analyzer = DictionaryAnalyzer(user_words)
    return format_morphemes(
        analyze_morphemes(documents_df, "name", analyzer, **options)
    )


def format_morphemes(analyzed_df):
    return [
        " ".join(map("/".join, zip(morphemes, tags)))
        for _, morphemes, tags in sorted(collect_tuples(analyzed_df))
    ]


def test_morphemes_are_tagged_and_filtered(spark):
    corpus = ["주방 세제", "주방 수건", "아기 수건", "아기 세제"]
    expected = {
        "아기용주방세제 (2L)": "아기/N 용/XS 주방/N 세제/N 2/SN L/SL",
        "좋은 비누를 大": "비누/N 를/J 大/SH",
        "수건이었다": "수건/N 이/VCP 었/EP",
        "무세제 퓨롱비누": "무/XP 세제/N 퓨롱/UNK 비누/N",
        unicodedata.normalize("NFD", "주방비누"): "주방/N 비누/N",
        "": "",
        None: "",
    }
    assert get_tagged_morphemes(spark, [*expected, *corpus], ["비누"])[
        : len(expected)
    ] == list(expected.values())
    assert get_tagged_morphemes(
        spark, ["좋은 비누!"], ["비누"], keep=["V", "E", "S"]
    ) == ["좋/V 은/E !/S"]


def test_keeps_verb_like_nouns_and_drops_verbs(spark):
    expected = {
        "극세사 담요": "극세사 담요",
        "극세사 행주": "극세사 행주",
        "아기 담요 입고": "아기 담요 입고",
        "극세사담요 새 입고": "극세사 담요 새 입고",
        "비누용기": "비누 용기",
        "쓰기 좋은 연필": "연필",
        "매일 쓰는 수건": "매일 수건",
        "잘 닦는 행주": "잘 행주",
        "맑은 향 바르는 크림": "향 크림",
        "먹기 좋게 먹는 과자": "과자",
        "생수 500mlx20 GOLD": "생수 500 ml x 20 GOLD",
    }
    actual = get_tagged_morphemes(spark, list(expected), ["비누", "ml", "x", "L"])
    assert [re.sub("/[A-Z]+", "", tagged) for tagged in actual] == list(
        expected.values()
    )


def test_held_out_compounds_are_split_into_their_words(spark):
    rng = random.Random(5)
    syllables = [chr(0xAC00 + 28 * n) for n in range(60)]
    words = sorted(
        {"".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(300)}
    )
    corpus = [" ".join(rng.sample(words, 4)) for _ in range(600)]
    held_out = [rng.sample(words, rng.randint(2, 4)) for _ in range(200)]
    actual = get_tagged_morphemes(
        spark, ["".join(parts) for parts in held_out] + corpus
    )
    is_correct = [
        tagged == " ".join(f"{part}/N" for part in parts)
        for tagged, parts in zip(actual, held_out)
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


@pytest.mark.parametrize("seed", range(20))
def test_lowest_cost_lattice_path_matches_brute_force(seed):
    rng, text = random.Random(seed), "abcdef"
    connection_costs = {
        pair: rng.randrange(6000)
        for pair in product(["EDGE", "UNK", "N", "V"], repeat=2)
    }
    spans = [(start, size) for start in range(6) for size in range(1, 7 - start)]
    matches = [
        {"start": start, "size": size, "pos_tag": tag, "word_cost": rng.randrange(4000)}
        for (start, size), tag in rng.sample(list(product(spans, "NV")), 15)
    ]
    word_costs = {
        (text[start:][:size], "UNK"): UNKNOWN_COSTS[size - 1] for start, size in spans
    }
    word_costs |= {
        (text[m["start"] :][: m["size"]], m["pos_tag"]): m["word_cost"] for m in matches
    }

    def enumerate_paths(suffix):
        heads = [head for head in word_costs if suffix.startswith(head[0])]
        return [
            [head, *tail]
            for head in heads
            for tail in enumerate_paths(suffix[len(head[0]) :])
        ] or [[]]

    def compute_path_cost(path):
        tags = ["EDGE", *(tag for _, tag in path), "EDGE"]
        return sum(map(word_costs.get, path)) + sum(
            map(connection_costs.get, pairwise(tags))
        )

    assert find_lowest_cost_path(text, matches, connection_costs) == min(
        enumerate_paths(text), key=compute_path_cost
    )


def test_everyday_korean_is_analyzed_with_or_without_spaces(spark, smallest_tables):
    expected = {
        "주방에서 함께 쓰시는 담요": "주방/N 에서/J 함께/M 시/EP 담요/N",
        "아이가잡기좋은세제170g": "아이/N 가/J 세제/N 170/SN g/SL",
        "유리로만들었고 매우 좋은 세정제": "유리/N 로/J 었/EP 매우/M 세정제/N",
        "샤푼델얼룩을 바로 씻는 양초 特大": "샤푼델/UNK 얼룩/N 을/J 바로/M 양초/N 特大/SH",
        "새 상품 입고": "새/M 상품/N 입고/N",
        "쓰세요": "",
        "비누" * 2000: " ".join(["비누/N"] * 2000),
        None: "",
    }
    dictionary_dfs = [
        read_table(spark, smallest_tables, f"morpheme_{n}")
        for n in ("entries", "links")
    ]
    names_df = table(spark, enumerate(expected), "doc_id int, name string")
    assert format_morphemes(
        analyze_by_dictionary(names_df, "name", *dictionary_dfs)
    ) == list(expected.values())
