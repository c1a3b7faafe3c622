from quayside.llm import queries
from quayside.llm.decontamination import contamination_report, find_leaks
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    docs_table,
    load_documents,
    empty_table,
    edge_case_table,
    generate_text,
)
from tests.support import assert_rows, load, table, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"
# The questions in this module are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to the lake, and then {} rows {} {} across it. How far does {} travel?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", "Mara", 2, "miles", "Mara"
)


def find_leaks_in_texts(spark, texts, items):
    rows = [
        (i, f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}")
        for i, text in enumerate(texts)
    ]
    return find_leaks(docs_table(spark, rows), table(spark, items, ITEMS_SCHEMA))


def test_query_flags_only_documents_containing_benchmark_items(spark, corpus_dir):
    items = [row["text"] for row in load(corpus_dir, "benchmark")]
    expected = [
        (i, any(item in text for item in items))
        for i, text in load_documents(corpus_dir)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_rows(result_df.select("doc_id", "contaminated"), expected)


def test_template_match_requires_consistent_slot_substitutions(spark):
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", " “"),
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Émile", "seven", "km", "Émile"
        ),
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bob", 2, "hours", "Cy"),
        ORIGINAL_QUESTION.replace("lake", "pond").replace("across", "along"),
    ]
    leaks_df = find_leaks_in_texts(spark, texts, [(7, ORIGINAL_QUESTION)])
    expected = [(i, 7, 30, 49, 11, 1.0, i == 2) for i in range(3)]
    assert_rows(leaks_df, expected)


def test_distinguishes_items_with_same_template_by_slots(spark):
    three_person_question = QUESTION_TEMPLATE.format(
        "Ann", 3, "km", "Bob", 2, "hours", "Cy"
    )
    items = [(item_id, ORIGINAL_QUESTION) for item_id in range(50)] + [
        (99, three_person_question)
    ]
    texts = [QUESTION_TEMPLATE.format("Dee", 8, "feet", "Eli", 9, "days", "Flo")]
    assert_rows(find_leaks_in_texts(spark, texts, items).select("item_id"), [(99,)])


def test_handles_short_and_numeric_items(spark):
    items = [
        (1, "What is the capital city of Freedonia?"),
        (2, "Yes or no?"),
        (3, "1 2 3 4 5 6 7 8 9 10 11 12"),
        (4, None),
        (None, "this item has no id and is therefore left out of the search"),
    ]
    texts = [
        "what is the capital city of Sylvania",
        "Yes or no?",
        "9 8 7 6 5 4 3 2 1 0 20 30",
    ]
    leaks_df = find_leaks_in_texts(spark, [*texts, items[2][1], items[4][1]], items)
    assert_rows(leaks_df.select("doc_id", "item_id"), [(0, 1), (3, 3)])


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_table(spark)
    benchmark_df = table(spark, [(1, generate_text(1, 20))] * 2, ITEMS_SCHEMA)
    report_rows = collect_tuples(
        contamination_report(docs_df, find_leaks(docs_df, benchmark_df))[
            "doc_id", "n_leaks"
        ]
    )
    assert_rows(
        report_rows,
        [(i, (text or "").count(generate_text(1, 20))) for i, text in EDGE_CASE_ROWS],
    )
    assert find_leaks(empty_table(spark), benchmark_df).isEmpty()
    assert find_leaks(docs_df, table(spark, [], ITEMS_SCHEMA)).isEmpty()
    assert find_leaks(
        docs_table(spark, [(1, None)]), table(spark, [(1, "")], ITEMS_SCHEMA)
    ).isEmpty()
