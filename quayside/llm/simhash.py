"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact tiled Hamming search.

Distinct fingerprints are grouped into *tiles* by popcount, and pairs of tiles are compared
exhaustively with XOR and a bit count. The popcount difference is a lower bound on the Hamming
distance, so tile pairs whose popcounts differ by more than the radius are pruned.

A single 64-bit popcount would prune only two thirds of the tile pairs, so popcounts are computed
per *segment* of the fingerprint and their differences summed. The segment count is chosen so that
fingerprints with equal popcounts fill about one tile. Each tile is then compared with a few dozen
others in a corpus of millions, and a few hundred in a corpus of billions. Segmentation affects only
performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from quayside.llm.components import connected_components
from quayside.llm.corpus import Columns, map_texts, select_texts, exclude_documents
from quayside.operators.joins import skew_safe_join
from quayside.session import materialize

HASH_SEED = 42
TILE_SIZE = 512

_MAX_SEGMENTS = 16
# Stop adding segments before a tile would fan out to more than this many cells.
_MAX_NEIGHBOUR_CELLS = 1024
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row.

    Shingles are ASCII-lowercased word n-grams joined by spaces; a text with fewer than
    ``shingle_size`` words is a single shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        values = b"".join(_compute_simhash(text, shingle_size) for text in texts)
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": np.frombuffer(values, np.int64),
        }

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_similar_pairs(
    distinct_df: DataFrame, radius: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(one, other)`` pairs of distinct fingerprints within Hamming distance ``radius``."""
    grid = _PopcountGrid.for_corpus(distinct_df.count(), radius, tile_size)
    with_cell_df = distinct_df.select(
        "fingerprint", grid.cell(col("fingerprint")).alias("cell")
    )
    cells_df = with_cell_df.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), "parts").alias("part")
    tiles_df = materialize(
        skew_safe_join(with_cell_df, cells_df, ["cell"])
        .groupBy(struct("cell", part).alias("tile"))
        .agg(collect_list("fingerprint").alias("members")),
        "tiles",
    )
    # Pair tile keys first and join their members afterwards, to spread a hot cell over many tasks.
    neighbour_cells = transform(
        lit(grid.steps_within(radius)), lambda offset: col("tile.cell") + offset
    )
    tile_pairs_df = (
        tiles_df.select(
            col("tile").alias("left"), explode(neighbour_cells).alias("cell")
        )
        .join(tiles_df.select(col("tile").alias("right"), "tile.cell"), "cell")
        .filter(col("left") <= col("right"))
        .join(tiles_df.toDF("left", "ones"), "left")
        .join(tiles_df.toDF("right", "others"), "right")
        .select("ones", "others", (col("left") == col("right")).alias("is_same"))
    )
    return tile_pairs_df.mapInArrow(
        partial(_compare_tiles, radius), "one long, other long"
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is
    the minimum id in the connected component. Fingerprints are deduplicated before the search.
    Texts with no words have fingerprint 0 and are clustered like any other. Rows that share an id
    are each clustered by their own text.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_size), "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    components_df = connected_components(
        find_similar_pairs(distinct_df, radius, tile_size)
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(
            df, components_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
        )
        return joined_df.withColumn("root", coalesce("root", "fingerprint"))

    component_ids_df = (
        with_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    return skew_safe_join(
        with_root(fingerprints_df), component_ids_df, ["root"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id per ``near_duplicates`` cluster.

    Among rows that share an id, the one whose text sorts first is kept. If any of them is a
    near-duplicate of a document with a smaller id, all are dropped.
    """
    clusters_df = near_duplicates(docs, shingle_size, radius)
    duplicate_ids_df = materialize(
        clusters_df.filter("doc_id != component_id").select("doc_id"), "copies"
    )
    retained_df = exclude_documents(docs, duplicate_ids_df).select(
        "doc_id", struct("*").alias("row")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("row.text")
    return (
        retained_df.withColumn("rank", row_number().over(window_spec))
        .filter("rank = 1")
        .select("row.*")
    )


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile, is_same_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            if is_same_tile.as_py():
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            if len(left_idx):
                yield pa.record_batch(
                    {"one": left[left_idx], "other": right[right_idx]}
                )


class _PopcountGrid:
    """Maps fingerprints to *cell* ids. A cell's members have equal popcounts in every segment."""

    def __init__(self, n_segments: int):
        self._bounds = list(
            pairwise(64 * index // n_segments for index in range(n_segments + 1))
        )
        self._weights = [
            (math.ceil(64 / n_segments) + 1) ** index for index in range(n_segments)
        ]

    @classmethod
    def for_corpus(cls, corpus_size: int, radius: int, tile_size: int) -> _PopcountGrid:
        grid = cls(1)
        for finer_grid in map(cls, range(2, _MAX_SEGMENTS + 1)):
            if corpus_size * grid.chance_of_same_cell() <= tile_size:
                break
            if len(finer_grid.steps_within(radius)) > _MAX_NEIGHBOUR_CELLS:
                break
            grid = finer_grid
        return grid

    def chance_of_same_cell(self) -> float:
        widths = [stop - start for start, stop in self._bounds]
        return math.prod(math.comb(2 * width, width) / 4**width for width in widths)

    def cell(self, fingerprint: Column) -> Column:
        cell_id = lit(0).cast("long")
        for (start, stop), weight in zip(self._bounds, self._weights):
            segment = shiftrightunsigned(
                shiftleft(fingerprint, start), 64 - (stop - start)
            )
            cell_id += bit_count(segment).cast("long") * weight
        return cell_id

    def steps_within(self, radius: int) -> list[int]:
        """Return the non-negative id offsets of the cells within ``radius``, including 0."""
        states = {(0, radius)}
        for weight in self._weights:
            states = {
                (offset + delta * weight, remaining - abs(delta))
                for offset, remaining in states
                for delta in range(-remaining, remaining + 1)
            }
        return sorted({abs(offset) for offset, _ in states})
