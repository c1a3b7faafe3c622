"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows with the
same columns as ``docs``. Rows without a ``doc_id`` are dropped, null text is treated as empty, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, when

from quayside.llm import packing, recipe, simhash
from quayside.llm.corpus import exclude_documents
from quayside.llm.decontamination import find_leaks
from quayside.llm.line_dedup import dedup_lines
from quayside.session import (
    IterationMaterializer,
    limit_read_buffers,
    materialize,
    scoped_settings,
)
from quayside.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Both the JVM and Python hold each Arrow batch off-heap, and the default limit is 64 MB per batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def _with_memory_limits(stage: Stage) -> Stage:
    """Limit a stage's off-heap memory by capping its read buffers and Arrow batch size.

    Stages materialize their filtering decisions before returning, so no text is sent to Python
    after the call.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_read_buffers(spark)
        with scoped_settings(spark, SMALL_ARROW_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return run_stage


@_with_memory_limits
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the quality rules, and any rows sharing their ids."""
    rejected_df = recipe.evaluate_corpus_quality(docs, sf_dir).filter(~col("kept"))
    return exclude_documents(
        docs, materialize(rejected_df.select("doc_id"), "rejected")
    )


@_with_memory_limits
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many documents and update ``n_chars``.

    All rows are retained, even if their text becomes empty.
    """
    document = col("document")
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        updated_document = document.withField("n_chars", length)
        document = when(col("n_dropped") > 0, updated_document).otherwise(document)
    return dedup_lines(docs, recipe.LINE_RULE).select(inline(array(document)))


@_with_memory_limits
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Empty texts form a single group."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


@_with_memory_limits
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and any rows sharing their ids."""
    leaks_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs, materialize(leaks_df.select("doc_id").distinct(), "contaminated")
    )


@_with_memory_limits
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document chunk, with its token ``ids`` and sequence position.

    Use ``quayside.llm.packing.assemble_sequences`` to combine these into one row per sequence.
    """
    return packing.pack(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer("corpus")
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
