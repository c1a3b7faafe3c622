"""Pack token pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced with two unpacked pieces if that leaves less unused capacity. Pieces are hash-partitioned
into buckets of bounded size that are packed independently. Each bucket is a representative sample
of the lengths, so this is nearly as efficient as global packing. The packer receives only lengths,
never tokens.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.tokenizing import TOKEN_ID_DTYPE
from quayside.operators.joins import skew_safe_join
from quayside.session import materialize

PACKING_BUCKET_SIZE = 50_000


def pack(
    pieces: DataFrame, capacity: int, lot_size: int = PACKING_BUCKET_SIZE
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be from 1 to ``capacity``; any other value, including null, raises
    ``ValueError``. Offsets start at 0 and leave no gaps, and sequence ids are unique but not
    consecutive. Ties in length are broken by ``doc_id`` and ``piece``. Duplicate rows are packed
    individually, other columns are passed through, and existing ``sequence_id`` and ``offset``
    columns are overwritten. Assignments depend on the input partitioning only if more than
    ``lot_size`` (the target bucket size) rows share an id.
    """
    # Materialize so that the generated row ids stay stable when tasks are retried.
    indexed = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    indexed = materialize(indexed, "pieces")
    sizes = indexed.select(
        "n", "row.doc_id", "row.piece", col("row.length").cast("long")
    )
    sizes = sizes.toDF("n", "doc_id", "piece", "length")
    is_valid_length = col("length").between(1, capacity)
    n_total, n_valid = sizes.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces do not have a length from 1 to {capacity}"
        )
    n_buckets = max(1, math.ceil(n_total / lot_size))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "n")]
        )
        sequences = list(best_two_fit(bucket["length"].to_numpy(), capacity))
        counts = list(map(len, sequences))
        lengths = np.concatenate(sequences)
        sequence_indices = np.repeat(np.arange(len(counts)), counts)
        starts = lengths_to_offsets(lengths)
        offsets = starts[:-1] - starts[lengths_to_offsets(counts)[sequence_indices]]
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = (
            sequence_indices[length_order] * n_buckets + bucket["lot"][0].as_py()
        )
        return pa.table(
            {
                "n": bucket["n"],
                "sequence_id": sequence_ids,
                "offset": offsets[length_order],
            }
        )

    assignments = (
        assign_packing_buckets(sizes, n_buckets, lot_size)
        .groupBy("lot")
        .applyInArrow(pack_bucket, "n long, sequence_id long, offset long")
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return indexed.join(assignments, "n").select(row.alias("row")).select("row.*")


def assign_packing_buckets(
    sizes: DataFrame, n_buckets: int, lot_size: int
) -> DataFrame:
    """Add a bucket id column, ``lot``, with at most roughly ``3 * lot_size`` rows per bucket.

    Rows are bucketed by a hash of ``doc_id`` and ``piece``, regardless of input partitioning. An
    oversized bucket, e.g. from a heavily skewed id, is redistributed by hashing the row id ``n``.
    """
    bucketed = sizes.withColumn(
        "lot", pmod(xxhash64("doc_id", "piece"), lit(n_buckets))
    )
    oversized_buckets = (
        bucketed.groupBy("lot").count().filter(col("count") > 2 * lot_size)
    )
    rehashed_bucket = when(
        col("count").isNotNull(), pmod(xxhash64("n"), lit(n_buckets))
    )
    return skew_safe_join(bucketed, oversized_buckets, ["lot"], "left").select(
        *sizes.columns, coalesce(rehashed_bucket, "lot").alias("lot")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed ``tokenize`` pieces into one training row per sequence.

    ``input_ids`` holds the unpadded tokens. ``doc_ids`` and ``offsets`` mark where each document
    starts, which is needed to mask attention across document boundaries.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))

    @arrow_udf("array<int>")
    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        buffers = list(map(b"".join, pieces.to_pylist()))
        offsets = lengths_to_offsets(list(map(len, buffers))) // TOKEN_ID_DTYPE.itemsize
        token_ids = np.frombuffer(b"".join(buffers), TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))

    return sequences.select(
        "sequence_id",
        concat_token_ids("parts.ids").alias("input_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths of each packed sequence. Lengths must be from 1 to ``capacity``."""
    histogram = _LengthHistogram(lengths, capacity)
    while histogram.longest_within(capacity):
        sequence, free_space = [], capacity
        while length := histogram.longest_within(free_space):
            sequence.append(histogram.take(length))
            free_space -= length
        # Never swap out a lone piece: as the longest remaining, it would be no easier to pack later.
        if free_space and len(sequence) > 1:
            if pair := histogram.tightest_pair(
                above=sequence[-1], within=sequence[-1] + free_space
            ):
                histogram.put_back(sequence.pop())
                sequence += map(histogram.take, pair)
        yield sequence


class _LengthHistogram:
    """Counts of the remaining unpacked pieces, by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, max_length: int) -> int:
        index = bisect_right(self._lengths, max_length)
        return self._lengths[index - 1] if index else 0

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths.pop(bisect_right(self._lengths, length) - 1)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1

    def tightest_pair(self, above: int, within: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in ``(above, within]``, or ``None``.

        Ties are broken in favor of the most balanced pair.
        """
        lengths = np.flatnonzero(self._counts[:within])
        shorter = lengths[2 * lengths <= within]
        longer = lengths[np.searchsorted(lengths, within - shorter, side="right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        if sums.max(initial=0) <= above:
            return None
        best_index = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best_index]), int(shorter[best_index])
