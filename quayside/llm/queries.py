"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
)

from quayside.functions.text import trim_ascii
from quayside.llm import (
    backoff,
    decontamination,
    licenses,
    packing,
    recipe,
    simhash,
    substrings,
)
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.sharding import ShardTable
from quayside.llm.url_filters import RULES_SCHEMA, filter_urls
from quayside.sources.tables import literal_table, read_table


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of repeated lines dropped per document and a hash of the remaining text."""
    return dedup_lines(read_table(spark, sf_dir, "documents"), recipe.LINE_RULE).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return licenses.license_report(read_table(spark, sf_dir, "documents"))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each tokenized document piece."""
    pieces = recipe.tokenize_documents(read_table(spark, sf_dir, "documents"))
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(piece_checksums, recipe.SEQUENCE_TOKENS)


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL or an alias."""
    rules = literal_table(spark, recipe.URL_RULES, RULES_SCHEMA)
    return filter_urls(read_table(spark, sf_dir, "pages"), rules)


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from the whole corpus."""
    return backoff.score_corpus(read_table(spark, sf_dir, "documents"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a hash of the remaining words."""
    docs = read_table(spark, sf_dir, "documents")
    normalized_text = regexp_replace(trim_ascii("text"), r"\s{2,}|[\t-\r]", " ")
    return substrings.remove_repeats(docs, recipe.REPEAT_WINDOW).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return recipe.evaluate_corpus_quality(
        read_table(spark, sf_dir, "documents"), sf_dir
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id among its near duplicates."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash.near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return ShardTable(recipe.SHARDS).place(
        read_table(spark, sf_dir, "documents").select("doc_id")
    )
