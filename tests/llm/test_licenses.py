import re

import pytest

from quayside.llm import queries
from quayside.llm.license_texts import NOTICES, LicenseTemplate
from quayside.llm.licenses import find_licenses, license_report
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    docs_table,
    load_documents,
    empty_table,
    edge_case_table,
    generate_text,
)
from tests.support import assert_rows, physical_plan, collect_tuples

WORDS = [f"w{i}" for i in range(40)]


def assert_base_findings(report_df, rows):
    expected = [(doc_id, *plain.base_licenses(text)) for doc_id, text in rows]
    assert_rows(report_df.drop("labels", "score"), expected)
    for base_labels, labels, score in collect_tuples(
        report_df.select("base_labels", "labels", "score")
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            score > 0
        ) == bool(labels)


def test_query_matches_reference_without_python_udfs(spark, corpus_dir):
    report_df = queries.license_scan(spark, corpus_dir)
    assert_base_findings(report_df, load_documents(corpus_dir))
    assert not report_df.filter("labels = 'gpl'").isEmpty()
    plan = physical_plan(report_df)
    assert not any(name in plan for name in ("Python", "Arrow", "RDD", "NestedLoop"))


def test_counts_every_phrase_occurrence(spark):
    texts = [
        "CC BY-NC cc_by_nc\ncc by nc, UNDER the (MIT) license",
        "cc by ncé; under the mit; the mit license; apache license version 20",
        "under the mit under the mit license mit license",
        "cc by nc",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, "Apache License, Version 2.0")]
    assert_base_findings(license_report(docs_table(spark, rows)), rows)


def test_tokenization_regex_has_no_character_ranges(spark, corpus_dir):
    plan = physical_plan(queries.license_scan(spark, corpus_dir))
    char_classes = re.findall(r"\[\^(.*?)\]\+", plan)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x180), 0x2003, 0x212A, 0x3000, 0xAC00, 0x1F600]
    rows = [
        (code_point, "{0}cc{0}by{0}{0}nc{0}".format(chr(code_point)))
        for code_point in code_points
    ]
    rows += [rows[0], (0, None), (-1, None), (-1, ""), (-2, "cc by")]
    assert_base_findings(
        license_report(docs_table(spark, [*rows, (None, "cc by nc")])), rows
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    variants = [
        WORDS[:15] + ["and", "also"] + WORDS[15:30] + WORDS[31:],
        WORDS + WORDS,
        WORDS[:20] + ["far"] * 9 + WORDS[20:],
        WORDS[:20],
        # Swapped word runs match on nearby diagonals, but only half of them align in order.
        [
            word
            for i in range(0, 40, 8)
            for word in WORDS[i + 4 : i + 8] + WORDS[i : i + 4]
        ],
    ]
    docs_df = docs_table(
        spark, [(i, " ".join(["so", *words])) for i, words in enumerate(variants)]
    )
    spans_df = find_licenses(docs_df, [LicenseTemplate("own", " ".join(WORDS), 0.6)])
    expected = [(0, 1, 41, 39 / 41), (1, 1, 40, 1.0), (1, 41, 80, 1.0)]
    assert_rows(spans_df.select("doc_id", "first_word", "last_word", "score"), expected)


def test_detects_edited_notices(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 20)}\n# "
            + notice.text.replace(" this ", " my very own\n# "),
        )
        for i, notice in enumerate(NOTICES)
    ]
    report_df = license_report(docs_table(spark, rows)).select("doc_id", "labels")
    assert_rows(report_df, [(i, notice.label) for i, notice in enumerate(NOTICES)])


def test_handles_edge_cases_and_empty_input(spark):
    assert_base_findings(license_report(edge_case_table(spark)), EDGE_CASE_ROWS)
    assert license_report(empty_table(spark)).isEmpty()
    with pytest.raises(ValueError):
        find_licenses(empty_table(spark), [LicenseTemplate("short", "two words")])
