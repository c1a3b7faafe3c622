"""Operators that control how rows are partitioned across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.session import get_task_slots

# Below this size, the cost of a shuffle outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 256 << 10


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy input across all task slots.

    Compressed text is read in few splits, and analyzing it takes far longer than reading it. An
    input that is tiny, or already large enough to use every slot, is returned without a shuffle.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    num_slots = get_task_slots(spark)
    scans = plan.collectLeaves()
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    scan_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    is_tiny = int(plan.stats().sizeInBytes()) <= _MIN_REPARTITION_BYTES
    should_repartition = not is_tiny and scan_bytes < num_slots * split_bytes
    return df.repartition(num_slots, *keys) if should_repartition else df


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, evenly sized files.

    A rebalance coalesces small partitions into one task and, unlike ``repartition``, splits a
    skewed partition across several.
    """
    return df.hint("rebalance", *partition_by)
