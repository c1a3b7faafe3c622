"""Stable, balanced sharding using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference order over the slots of a prime-sized lookup table, derived only from
its name. Shards claim their most preferred free slot in round-robin order. This distributes the
slots evenly, and adding or removing a shard leaves nearly all other slot assignments unchanged.
Assigning a row takes one hash and one lookup, with no shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from quayside.functions.columns import named
from quayside.operators.partitioning import rebalance_for_write
from quayside.sources.tables import literal_table

# Limits the broadcast lookup table to a few tens of megabytes.
MAX_SLOTS = 1 << 20


class ShardTable:
    """A lookup table that maps slots to shards.

    ``shards`` is a sequence of names or a mapping of names to weights; order does not matter.
    ``slots`` must be prime and stay the same when the shards change. A hundred slots per shard
    keep the shard sizes within one percent of each other.
    """

    def __init__(
        self, shards: Sequence[str] | Mapping[str, float], slots: int = 65_537
    ):
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or len(weights) < len(shards) or min(weights.values()) <= 0:
            raise ValueError("shards need distinct names and positive weights")
        if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"slots must be a prime from {len(weights)} to {MAX_SLOTS}"
            )
        self.names = sorted(weights)
        self.owners = _assign_slots(
            self.names, [weights[name] for name in self.names], slots
        )

    def place(
        self, df: DataFrame, key: str = "doc_id", output_col: str = "shard"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the name of each row's shard.

        Keys are hashed as strings, so integer width does not matter. Equal keys map to the same
        shard, as do all null keys, so no rows are dropped.
        """
        slot = pmod(xxhash64(named(key).cast("string")), lit(len(self.owners)))
        return (
            df.select(struct("*").alias("row"), slot.alias("slot"))
            .join(broadcast(self._slot_rows(df.sparkSession)), "slot")
            .select(col("row").withField(f"`{output_col}`", col("owner")).alias("row"))
            .select("row.*")
        )

    def moves(
        self, df: DataFrame, target: ShardTable, key: str = "doc_id"
    ) -> DataFrame:
        """Return ``key``, ``old_shard`` and ``new_shard`` for rows that ``target`` would reassign."""
        old_assignments = self.place(
            df.select(named(key).alias("key")), "key", "old_shard"
        )
        return target.place(old_assignments, "key", "new_shard").filter(
            "old_shard != new_shard"
        )

    def write(self, df: DataFrame, path: str, key: str = "doc_id") -> None:
        """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
        sharded_df = rebalance_for_write(self.place(df, key), ["shard"])
        sharded_df.write.parquet(path, partitionBy="shard")

    def _slot_rows(self, spark: SparkSession) -> DataFrame:
        arrays_df = literal_table(
            spark, [(self.names, self.owners)], "names array<string>, owners array<int>"
        )
        return arrays_df.select("names", posexplode("owners")).select(
            col("pos").cast("long").alias("slot"), get("names", "col").alias("owner")
        )


def _assign_slots(names: list[str], weights: list[float], slots: int) -> list[int]:
    """Assign slots by weighted round-robin and return the shard index for each slot."""
    slot_to_shard: list[int | None] = [None] * slots
    preferences = [_slot_permutation(name, slots) for name in names]
    heap = sorted((1 / weight, shard, 1) for shard, weight in enumerate(weights))
    for _ in range(slots):
        _, shard, turn = heap[0]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
        heapq.heapreplace(heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return slot_to_shard


def _slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``slots`` is prime, so any stride visits each slot once."""
    quotient, start = divmod(
        int.from_bytes(hashlib.sha256(name.encode()).digest()), slots
    )
    stride = 1 + quotient % (slots - 1)
    return ((start + rank * stride) % slots for rank in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
