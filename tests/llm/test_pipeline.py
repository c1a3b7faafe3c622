import random

import pytest

import corpus_pipeline
from quayside.llm import recipe
from quayside.session import materialize
from quayside.sources.tables import read_table
from tests.llm import plain
from tests.llm.samples import empty_table, edge_case_table
from tests.support import assert_rows, load, table, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs[:-1])
    raw, filtered, line_deduped, near_deduped, decontaminated = (
        collect_tuples(df["doc_id", "text"]) for df in stage_dfs[:-1]
    )

    passes_quality = dict(
        collect_tuples(
            recipe.evaluate_corpus_quality(stage_dfs[0], corpus_dir)["doc_id", "kept"]
        )
    )
    assert_rows(filtered, [doc for doc in raw if passes_quality[doc[0]]])
    assert_rows(
        line_deduped, [row[:2] for row in plain.dedup_lines(filtered, filtered)]
    )
    canonical_ids = {
        component_id for _, _, component_id in plain.simhash_groups(line_deduped)
    }
    assert_rows(near_deduped, [doc for doc in line_deduped if doc[0] in canonical_ids])
    items = [row["text"] for row in load(corpus_dir, "benchmark")]
    assert_rows(
        decontaminated,
        [doc for doc in near_deduped if not any(item in doc[1] for item in items)],
    )
    assert (
        len(raw)
        > len(filtered)
        > len(near_deduped)
        > len(decontaminated)
        > 0.7 * len(raw)
    )

    expected_pieces = collect_tuples(recipe.tokenize_documents(stage_dfs[-2]))
    assert_rows(stage_dfs[-1].drop("sequence_id", "offset"), expected_pieces)
    assert_rows(corpus_pipeline.run(spark, corpus_dir), collect_tuples(stage_dfs[-1]))


def test_quality_model_vocabulary_covers_all_high_quality_documents(spark, tmp_path):
    # Each synthetic text has its own vocabulary, so any omitted from training would look garbled.
    word_ids = random.Random(0).choices(range(25), k=200)
    rows = [
        (i, " ".join(f"{i}-{word_id}" for word_id in word_ids), "xx")
        for i in range(1101)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    labels_df = table(
        spark, [(i, int(i < 1100)) for i in range(1101)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    filtered_df = STAGES["quality_rules"](spark, docs_df, str(tmp_path))
    assert_rows(filtered_df.select("doc_id"), [(i,) for i in range(1100)])


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", {-5, 6, 9, 2**62}),
        ("line_dedup", {1, 2, 3, 4, -5, 6, 8, 9, 10, 2**62}),
        ("simhash_near_dedup", {1, 4, -5, 8, 9, 2**62}),
        ("benchmark_decontamination", {1, 2, 3, 4, -5, 6, 8, 9, 10, 2**62}),
        ("best_fit_packing", {1, 2, 3, 4, -5, 6, 8, 9, 10, 2**62}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, kept_ids):
    result_df = materialize(STAGES[name](spark, edge_case_table(spark), corpus_dir))
    assert {
        doc_id for (doc_id,) in collect_tuples(result_df.select("doc_id"))
    } == kept_ids
    assert (
        name == "best_fit_packing" or result_df.dtypes == edge_case_table(spark).dtypes
    )
    empty_result_df = STAGES[name](spark, empty_table(spark), corpus_dir)
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()
