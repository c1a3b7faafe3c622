"""Build and read an inverted index stored as Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from quayside.functions.columns import named
from quayside.operators.joins import skew_safe_join
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.search.analysis import Analyzer, restore_analyzer
from quayside.sinks.datasets import write_parquet
from quayside.storage.commits import CommitLog
from quayside.storage.location import Location

FIELD_TERM_KEYS = ["field_name", "term"]

_POSTINGS_SCHEMA = (
    "field_name string, term string, doc_id string, term_count int, doc_length int"
)
_TERMS_SCHEMA = (
    "field_name string, term string, doc_frequency bigint, occurrence_count bigint"
)
_IMPACTS_SCHEMA = (
    "impacts array<struct<term_count: int, doc_length: int, doc_count: bigint>>"
)


@dataclass(frozen=True)
class SearchIndex:
    """A snapshot of one complete index build. It stays readable after a later build is published.

    ``postings`` has ``field_name, term, doc_id, term_count, doc_length`` and ``terms`` has
    ``field_name, term, doc_frequency, occurrence_count``. ``term_impacts`` adds each term's number
    of documents per term count and document length, which bounds its scores without scanning its
    postings. Document counts and mean lengths are per field and exclude documents with no tokens
    in that field. The analyzer is stored with the build, so queries and documents are always
    analyzed with the same rules.
    """

    postings: DataFrame
    terms: DataFrame
    term_impacts: DataFrame
    analyzer: Analyzer
    doc_counts: dict[str, int]
    mean_lengths: dict[str, float]

    def postings_with_frequency(self) -> DataFrame:
        """Return the postings joined with each term's ``doc_frequency``."""
        return skew_safe_join(
            self.postings, self.terms.drop("occurrence_count"), FIELD_TERM_KEYS
        )


def analyze(documents: DataFrame, field: str, analyzer: Analyzer) -> Column:
    """Tokenize a string field, or all elements of an array field."""
    is_array = isinstance(documents.schema[field].dataType, ArrayType)
    return analyzer.tokens(array_join(named(field), " ") if is_array else named(field))


def extract_term_occurrences(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return one row per token and matching term.

    ``opens_field`` is true for exactly one row per document and field, so documents can be
    counted downstream without a distinct count.
    """
    analyzed_fields = [
        struct(
            lit(field).alias("field_name"),
            analyze(documents, field, analyzer).alias("tokens"),
        )
        for field in fields
    ]
    return (
        repartition_for_parallelism(documents, "doc_id")
        .select(col("doc_id").cast("string"), inline(array(*analyzed_fields)))
        .withColumn("doc_length", size("tokens"))
        .select(
            "field_name",
            "doc_id",
            "doc_length",
            posexplode("tokens").alias("place", "token"),
        )
        .withColumn("term", explode(analyzer.matching_terms(col("token"))))
        .withColumn("opens_field", (col("place") == 0) & (col("term") == col("token")))
        .drop("place", "token")
    )


def build_postings(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Count terms per document. The shuffle key includes ``doc_id`` to avoid skew on hot terms."""
    return (
        extract_term_occurrences(documents, fields, analyzer)
        .groupBy(*FIELD_TERM_KEYS, "doc_id", "doc_length")
        .agg(
            F.count("*").cast("int").alias("term_count"),
            F.max("opens_field").alias("opens_field"),
        )
    )


def compute_document_frequency(postings: DataFrame) -> DataFrame:
    """Compute ``doc_frequency`` and ``occurrence_count`` per field and term."""
    return postings.groupBy(*FIELD_TERM_KEYS).agg(
        F.count("*").alias("doc_frequency"),
        F.sum("term_count").alias("occurrence_count"),
    )


def _compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute each term's frequencies, ``impacts`` and contribution to the field totals."""
    doc_count = col("doc_count")
    first_token_count = col("opened")
    return (
        postings.groupBy(*FIELD_TERM_KEYS, "term_count", "doc_length")
        .agg(F.count("*").alias("doc_count"), count_if("opens_field").alias("opened"))
        .groupBy(FIELD_TERM_KEYS)
        .agg(
            F.sum(doc_count).alias("doc_frequency"),
            F.sum(doc_count * col("term_count")).alias("occurrence_count"),
            collect_list(struct("term_count", "doc_length", doc_count)).alias(
                "impacts"
            ),
            F.sum(first_token_count).alias("documents"),
            F.sum(first_token_count * col("doc_length")).alias("tokens"),
        )
    )


def build_index(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer, path: str
) -> SearchIndex:
    """Build an index and publish it once it is fully written. ``doc_id`` must be unique."""
    spark = documents.sparkSession
    with CommitLog(spark, path).publishing(replace_from=1) as build_dir:
        # Sorting by term improves compression and lets term lookups skip most Parquet pages.
        postings = build_postings(documents, fields, analyzer).sortWithinPartitions(
            "term"
        )
        terms = _compute_term_statistics(
            write_parquet(postings, f"{build_dir}/postings")
        )
        field_totals = (
            write_parquet(terms, f"{build_dir}/terms")
            .groupBy("field_name")
            .agg(F.sum("documents"), F.sum("tokens"))
            .collect()
        )
        metadata = {
            "analyzer": analyzer.settings(),
            "doc_counts": {field: count for field, count, _ in field_totals},
            "mean_lengths": {
                field: tokens / count for field, count, tokens in field_totals
            },
        }
        Location(spark, f"{build_dir}/index.json").create(json.dumps(metadata))
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Open the latest committed build under ``path``."""
    commit_log = CommitLog(spark, path)
    builds = commit_log.live()
    if not builds:
        raise FileNotFoundError(f"no index at {path}")
    build_dir = commit_log.folder(builds[-1])
    metadata = json.loads(Location(spark, f"{build_dir}/index.json").read_text())
    return SearchIndex(
        spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{build_dir}/postings"),
        spark.read.schema(_TERMS_SCHEMA).parquet(f"{build_dir}/terms"),
        spark.read.schema(f"{_TERMS_SCHEMA}, {_IMPACTS_SCHEMA}").parquet(
            f"{build_dir}/terms"
        ),
        restore_analyzer(metadata["analyzer"]),
        metadata["doc_counts"],
        metadata["mean_lengths"],
    )


def diff_postings(old: SearchIndex, new: SearchIndex) -> DataFrame:
    """Return postings whose count differs between builds, with ``old_count`` and ``new_count``."""
    join_keys = [*FIELD_TERM_KEYS, "doc_id"]
    old_df = old.postings.select(*join_keys, col("term_count").alias("old_count"))
    new_df = new.postings.select(*join_keys, col("term_count").alias("new_count"))
    return (
        old_df.join(new_df, join_keys, "full")
        .fillna(0)
        .filter(col("old_count") != col("new_count"))
    )
