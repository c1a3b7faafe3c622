import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.kneser_ney import KneserNey
from quayside.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_quality_metrics,
    train_model,
)
from quayside.llm.words import Words
from quayside.sources.tables import read_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    load_documents,
    empty_table,
    edge_case_table,
    generate_text,
)
from tests.support import assert_rows, table, collect_tuples

DOCS_WITH_LANGUAGE_SCHEMA = "doc_id long, text string, lang string"


def chances(model, texts, language):
    words = Words([text.encode() for text in texts])
    return model.probabilities(words, words.hashes(), pa.array([language] * len(texts)))


def log_perplexity(reference_model, text):
    words = text.split()
    return -np.mean(
        np.log([reference_model(word, words[:i]) for i, word in enumerate(words)])
    )


def assert_counts(result, rows):
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    assert_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("order, min_count", [(3, 1), (3, 2), (2, 2)])
def test_probabilities_match_reference_and_sum_to_one(spark, order, min_count):
    texts = [generate_text(seed, 200) for seed in range(40)]
    docs = table(spark, [(0, text, "xx") for text in texts], DOCS_WITH_LANGUAGE_SCHEMA)
    model = KneserNey.train(docs, order, min_count)
    reference_model = plain.kneser_ney(texts, order, min_count)

    words = f"{texts[0][:200]} unknown {generate_text('other', 50)}".split()
    expected = [reference_model(word, words[:i]) for i, word in enumerate(words)]
    assert chances(model, [" ".join(words)], "xx") == pytest.approx(expected, rel=1e-5)

    vocabulary = {*" ".join(texts).split(), "unknown"}
    next_word_probs = chances(model, [f"kl kl {word}" for word in vocabulary], "xx")[
        2::3
    ]
    assert next_word_probs.sum() == pytest.approx(1, rel=1e-5)
    assert np.isnan(chances(model, texts[:1], "yy")).all()


def test_quality_rules_counts_match_brute_force(spark, corpus_dir):
    assert_counts(queries.quality_rules(spark, corpus_dir), load_documents(corpus_dir))


def test_accuracy_on_held_out_labels(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    model = train_model(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    test_labels = labels.filter("quality = 0 OR doc_id % 3 = 0")
    scored_df = (
        evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(test_labels, "doc_id")
    )
    predictions = collect_tuples(scored_df["quality", "kept"])
    assert np.mean([kept for quality, kept in predictions if quality]) >= 0.98
    assert np.mean([not kept for quality, kept in predictions if not quality]) >= 0.9


def test_min_and_max_perplexity_thresholds_are_per_language(spark):
    def to_cyrillic(text):
        return text.translate(str.maketrans("klmnopqrst", "абвгдежзик"))

    # Shuffled boilerplate phrases have low perplexity without repeating any n-gram window.
    phrases = [" ".join(f"phrase{i}-{k}" for k in range(6)) for i in range(10)]
    rows = [(i, f"{generate_text(i, 200)} {phrases[i % 10]}", "aa") for i in range(100)]
    rows += [
        (i, to_cyrillic(generate_text(i, 200, 200)), "bb") for i in range(100, 200)
    ]
    rows += [(i, rows[0][1], "aa") for i in range(200, 250)]
    outliers = {
        "high_perplexity": (900, to_cyrillic(generate_text(900, 200, 200)), "aa"),
        "low_perplexity": (901, " ".join(random.Random(1).sample(phrases, 10)), "aa"),
        "too_short": (902, generate_text(902, 49), "aa"),
        "repetitive": (903, f"{generate_text(903, 40)} " * 2, "aa"),
    }
    docs = table(
        spark,
        [*rows, *outliers.values(), (904, generate_text(904, 80), "unseen")],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    result = evaluate_quality(docs, train_model(docs, docs.filter("doc_id < 900")))
    rejected_df = result.filter("NOT kept").select("doc_id", "reason")
    assert_rows(rejected_df, [(row[0], reason) for reason, row in outliers.items()])
    assert result.select("max_perplexity").distinct().count() == 3


def test_training_sample_limits_vocabulary_size(spark):
    rows = [
        (i, " ".join(f"{i:03d}-{k:03d}" for k in range(100)), str(i % 2))
        for i in range(100)
    ]
    docs = table(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    model = train_model(docs, docs, block_bytes=8000)
    n_known = 0
    vocabulary = [word for _, text, _ in rows for word in text.split()]
    for language in "01":
        oov_prob, *word_probs = chances(model, ["unknown", *vocabulary], language)
        n_known += sum(prob > oov_prob for prob in word_probs)
    assert n_known == 10_000


def test_model_trains_on_all_high_quality_documents(spark):
    texts = [f"{generate_text(seed, 6)} own{seed}" for seed in range(1500)]
    docs = table(
        spark,
        [(i, text, "xx") for i, text in enumerate(texts)],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    model = train_model(
        docs.union(docs.filter("doc_id < 100")), docs.filter("doc_id < 1400")
    )
    reference_model = plain.kneser_ney(texts[:1400], 3, 2)
    expected = {
        i: log_perplexity(reference_model, text) for i, text in enumerate(texts)
    }
    actual = dict(
        collect_tuples(compute_quality_metrics(docs, model)["doc_id", "log_perplexity"])
    )
    assert actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "training_bytes, scoring_bytes", [(5000, 1 << 20), (1 << 20, 1000)]
)
def test_perplexity_is_independent_of_batch_sizes(spark, training_bytes, scoring_bytes):
    # One language reverses each word of the other, so both have the same Kneser-Ney discounts.
    texts = [
        " ".join(w[:: (-1) ** i] for w in generate_text(i // 2, 150).split())
        for i in range(90)
    ]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    docs = table(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    model = KneserNey.train(
        docs.filter("doc_id < 80")["text", "lang"], block_bytes=training_bytes
    )
    reference_models = [
        plain.kneser_ney([row[1] for row in rows[i:80:2]], 3, 2) for i in (0, 1)
    ]
    expected = [log_perplexity(reference_models[i % 2], text) for i, text, _ in rows]
    actual = sorted(
        collect_tuples(
            compute_quality_metrics(docs, model, scoring_bytes)[
                "doc_id", "log_perplexity"
            ]
        )
    )
    assert [value for _, value in actual] == pytest.approx(expected, rel=1e-6)


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_table(spark)
    empty_df = empty_table(spark)
    assert_counts(evaluate_quality(docs, train_model(docs, docs)), EDGE_CASE_ROWS)
    untrained = train_model(empty_df, empty_df)
    assert (
        evaluate_quality(docs, untrained)
        .filter("kept = base_failed OR perplexity IS NOT NULL")
        .isEmpty()
    )
    assert evaluate_quality(empty_df, untrained).isEmpty()
