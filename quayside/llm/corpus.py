"""Helpers for reading, filtering and mapping over document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.functions.columns import to_struct_type
from quayside.llm.arrays import run_bounds
from quayside.operators.partitioning import repartition_for_parallelism

Columns = Mapping[str, object]

# Bytes of text a task processes at once. The derived arrays use about 30 times as much memory.
CHUNK_BYTES = 2 << 20


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``; drop null ids and make null text empty."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose id is null or appears in ``excluded_df``, leaving columns unchanged."""
    excluded_ids = excluded_df.select(col("doc_id").alias("unwanted_id"))
    return docs.where(col("doc_id").isNotNull()).join(
        excluded_ids, col("doc_id") == excluded_ids["unwanted_id"], "left_anti"
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(to_struct_type(schema))


def map_texts(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func(chunk, utf8_texts)`` to chunks of bounded size within each partition."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            for start, stop in pairwise(run_bounds(end_offsets // CHUNK_BYTES)):
                chunk = batch.slice(start, stop - start)
                yield pa.record_batch(
                    func(chunk, chunk["text"].to_pylist()), schema=output_schema
                )
            # Workers are reused across tasks and would otherwise retain their peak memory. Arrow
            # allocates from its own pool; NumPy and the tokenizer use the system allocator.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return (
        repartition_for_parallelism(texts_df)
        .withColumn("text", col("text").cast("binary"))
        .mapInArrow(map_batches, schema)
    )
