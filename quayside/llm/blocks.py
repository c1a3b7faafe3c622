"""Aggregations and joins on one hash per word of a corpus, using a few bytes per hash.

Shuffling n-grams as ordinary rows would move many times the size of the corpus. This module runs
the same relational operations on packed columns:

- ``TextBlocks`` distributes the documents into *blocks* of a few megabytes.
- Each block pre-aggregates its keys and sends one *shuffle batch* to each hash *partition*. Even
  a hot key is therefore shuffled at most once per block.
- ``reduce_by_key`` aggregates the batches into a table with one row per partition.
- ``look_up`` joins batches to such a table. Values are returned in key order, so no keys or
  document ids need to be shuffled back with them.

Block and partition counts both grow with the corpus, which bounds the size of every group. Batches
then shrink, down to one row per key, and the overhead per key rises. Doubling ``block_bytes`` gives
a quarter as many batches for twice the memory, so scale it with the square root of the corpus size
beyond about 30 GB. All steps are deterministic, so Spark can recompute them after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from quayside.llm.arrays import search_sorted_keys, reduce_values_by_key, run_bounds
from quayside.llm.corpus import Columns, arrow_schema, map_texts, select_texts
from quayside.llm.int_lists import (
    INTEGER_CODEC,
    ListCodec,
    compress_each,
    decompress_each,
    pack_sorted,
    unpack_sorted,
)
from quayside.operators.joins import union_by_name
from quayside.session import get_task_slots

BLOCK_BYTES = 3 << 20
SHUFFLE_BATCH_SCHEMA = "partition long, block long, keys binary, values binary"
# For jobs that materialize several steps, whose shuffle files Spark would otherwise retain.
LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_TABLE_SCHEMA = "partition long, keys binary, values binary"
_LOOKUP_RESULTS_SCHEMA = "block long, partition long, values binary"
_MIN_BLOCK_BYTES = 256 << 10
_ROW_BYTES = 32
_GROUPS_PER_TASK = 4
# Once this limit is reached, each task processes more groups sequentially.
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Block:
    """Documents sorted by id, with the values each lookup returned for the block's keys."""

    number: int
    doc_ids: np.ndarray
    texts: list[bytes]
    replies: list[np.ndarray]
    carried: dict[str, pa.Array]


@dataclass(frozen=True)
class KeySpace:
    """Keys taken from the top ``bits`` of a hash, split into ``partitions`` equal-width ranges."""

    bits: int
    partitions: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def parcels(self, block: Block, keys: np.ndarray, values: np.ndarray) -> Columns:
        """Pack sorted, distinct keys and integer values into ``SHUFFLE_BATCH_SCHEMA`` rows."""
        return self.parcels_from(block.number, keys, values)

    def parcels_from(
        self,
        source_id: int,
        keys: np.ndarray,
        values: np.ndarray | None = None,
        packing: ListCodec = INTEGER_CODEC,
    ) -> Columns:
        """Build shuffle batches like ``parcels``, with any codec. Lookups can omit ``values``."""
        width = min((1 << self.bits) // self.partitions + 1, (1 << 64) - 1)
        partition_ids = (keys // np.uint64(width)).astype(np.int64)
        bounds = run_bounds(partition_ids)
        n_batches = len(bounds) - 1
        packed = (
            pa.nulls(n_batches, pa.binary())
            if values is None
            else packing.pack(values, bounds)
        )
        return {
            "partition": partition_ids[bounds[:-1]],
            "block": np.full(n_batches, source_id),
            "keys": pack_sorted(keys, bounds),
            "values": packed,
        }


class TextBlocks:
    """A document table split into blocks. Texts are shuffled once per query, even if reused.

    The ``carried`` columns are passed through with the texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        carried: Sequence[str] = (),
    ):
        texts_df = select_texts(docs, *carried)
        self._carried = list(carried)
        self._carried_fields = [
            f"`{name}` {dtype}" for name, dtype in texts_df.dtypes[2:]
        ]
        self._bytes = (
            texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
        )
        min_blocks = min(
            get_task_slots(docs.sparkSession), self._bytes // _MIN_BLOCK_BYTES
        )
        self._count = max(math.ceil(self._bytes / block_bytes), min_blocks)
        bucketed_df = texts_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(self._count))
        )
        self._hold(bucketed_df)

    def with_carried(self, schema: str) -> str:
        """Return ``schema`` with the pass-through columns appended."""
        return ", ".join([schema, *self._carried_fields])

    def waves(self, max_waves: int) -> Iterator[TextBlocks]:
        """Yield the blocks in up to ``max_waves`` waves; use fewer to avoid idle task slots."""
        target_wave_size = get_task_slots(self._dealt.sparkSession) * _GROUPS_PER_TASK
        wave_size = math.ceil(
            self._count / min(max_waves, math.ceil(self._count / target_wave_size))
        )
        for start in range(0, self._count, wave_size):
            wave = copy(self)
            wave._count = min(wave_size, self._count - start)
            wave._hold(
                self._dealt.filter(col("block").between(start, start + wave_size - 1))
            )
            yield wave

    def key_space(self, extra_bits: int = 64) -> KeySpace:
        """Return a key space sized for at most one collision per ``2**extra_bits`` words.

        This bound holds until the key width reaches its 64-bit limit.
        """
        return KeySpace(min(64, self._bytes.bit_length() + extra_bits), self._count)

    def map(
        self,
        func: Callable[[Block], Columns],
        schema: str,
        *lookup_dfs: DataFrame,
        packing: ListCodec = INTEGER_CODEC,
    ) -> DataFrame:
        """Apply ``func`` to each block, with the block's values from any ``look_up`` results."""
        output_schema = arrow_schema(schema)
        n_lookups = len(lookup_dfs)
        carried = self._carried

        def map_block(rows: pa.Table) -> pa.Table:
            return pa.table(
                func(_decode_block(rows, [], carried)), schema=output_schema
            )

        def map_block_with_lookups(
            rows: pa.Table, lookup_results: pa.Table
        ) -> pa.Table:
            lookup_results = lookup_results.sort_by("partition")
            lookup_ids = lookup_results["look_up"].to_numpy()
            columns = (
                lookup_results["values"].filter(lookup_ids == index)
                for index in range(n_lookups)
            )
            values = [packing.unpack(column)[0] for column in columns]
            return pa.table(
                func(_decode_block(rows, values, carried)), schema=output_schema
            )

        blocks = _group_round_robin(self._rows, "block", self._count)
        if not lookup_dfs:
            return blocks.applyInArrow(map_block, schema)
        tagged_df = union_by_name(
            lookup_df.withColumn("look_up", lit(index))
            for index, lookup_df in enumerate(lookup_dfs)
        )
        return blocks.cogroup(
            _group_round_robin(tagged_df, "block", self._count)
        ).applyInArrow(map_block_with_lookups, schema)

    def _hold(self, bucketed_df: DataFrame) -> None:
        schema = self.with_carried("block long, doc_id long, text binary")
        self._dealt, self._rows = bucketed_df, map_texts(
            bucketed_df, _compress_texts, schema
        )


def map_partitions(
    key_space: KeySpace,
    batches_df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the shuffle batches of each partition."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: pa.Table) -> pa.Table:
        return pa.table(func(batches), schema=output_schema)

    return _group_round_robin(
        batches_df, "partition", key_space.partitions
    ).applyInArrow(map_partition, schema)


def reduce_by_key(
    key_space: KeySpace,
    batches_df: DataFrame,
    reducer: np.ufunc,
    keep: Callable[[np.ndarray], np.ndarray] | None = None,
    packing: ListCodec = INTEGER_CODEC,
) -> DataFrame:
    """Reduce values by key into a hash-partitioned table; ``keep`` filters the reduced values."""
    output_schema = arrow_schema(_TABLE_SCHEMA)

    def reduce_partition(batches: pa.Table) -> pa.Table:
        keys = unpack_sorted(batches["keys"])[0]
        values = packing.unpack(batches["values"])[0]
        keys, values = reduce_values_by_key(keys, values, reducer)
        if keep:
            mask = keep(values)
            keys, values = keys[mask], values[mask]
        bounds = np.array([0, len(keys)])
        row = [pack_sorted(keys, bounds), packing.pack(values, bounds)]
        return pa.table([batches["partition"][:1], *row], schema=output_schema)

    return _group_round_robin(
        batches_df, "partition", key_space.partitions
    ).applyInArrow(reduce_partition, _TABLE_SCHEMA)


def repartition_table(
    key_space: KeySpace, table: DataFrame, packing: ListCodec = INTEGER_CODEC
) -> DataFrame:
    """Repartition a ``reduce_by_key`` table into another ``key_space`` with the same key width."""
    output_schema = arrow_schema(SHUFFLE_BATCH_SCHEMA)

    def split_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, source_id in enumerate(batch["partition"].to_pylist()):
                row = pa.table(batch.slice(index, 1))
                keys = unpack_sorted(row["keys"])[0]
                values = packing.unpack(row["values"])[0]
                shuffle_batches = key_space.parcels_from(
                    source_id, keys, values, packing
                )
                yield pa.record_batch(shuffle_batches, schema=output_schema)

    return reduce_by_key(
        key_space,
        table.mapInArrow(split_partitions, SHUFFLE_BATCH_SCHEMA),
        np.add,
        packing=packing,
    )


def look_up(
    key_space: KeySpace,
    batches_df: DataFrame,
    table: DataFrame,
    packing: ListCodec = INTEGER_CODEC,
) -> DataFrame:
    """Left-join shuffle batch keys to a ``reduce_by_key`` table; unmatched keys get the value 0."""
    output_schema = arrow_schema(_LOOKUP_RESULTS_SCHEMA)

    def join_partition(batches: pa.Table, table_rows: pa.Table) -> pa.Table:
        (table_keys, _), (table_values, _) = unpack_sorted(
            table_rows["keys"]
        ), packing.unpack(table_rows["values"])
        query_keys, bounds = unpack_sorted(batches["keys"])
        matched_indices, positions = search_sorted_keys(table_keys, query_keys)
        values = np.zeros(
            (len(query_keys), *table_values.shape[1:]), table_values.dtype
        )
        values[matched_indices] = table_values[positions]
        columns = [batches["block"], batches["partition"], packing.pack(values, bounds)]
        return pa.table(columns, schema=output_schema)

    grouped_batches, grouped_table = (
        _group_round_robin(df, "partition", key_space.partitions)
        for df in (batches_df, table)
    )
    return grouped_batches.cogroup(grouped_table).applyInArrow(
        join_partition, _LOOKUP_RESULTS_SCHEMA
    )


def _group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Assign numbered groups of similar size to tasks round-robin, as hashing would cause skew."""
    n_slots = get_task_slots(df.sparkSession)
    n_tasks = min(
        n_groups, _MAX_TASKS, n_slots * math.ceil(n_groups / n_slots / _GROUPS_PER_TASK)
    )
    assigned_df = df.withColumn("task", (col(group_col) % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", group_col)


def _compress_texts(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
    return {
        **dict(zip(batch.schema.names, batch.columns)),
        "text": compress_each(texts),
    }


def _decode_block(
    rows: pa.Table, lookup_values: list[np.ndarray], carried: list[str]
) -> Block:
    rows = rows.sort_by("doc_id")
    texts = decompress_each(rows["text"])
    passthrough_cols = {name: rows[name].combine_chunks() for name in carried}
    return Block(
        rows["block"][0].as_py(),
        rows["doc_id"].to_numpy(),
        texts,
        lookup_values,
        passthrough_cols,
    )
